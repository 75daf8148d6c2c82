"""Example custom jobs built on the library."""
