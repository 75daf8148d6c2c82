"""Native column expressions that run in generated JVM code, without Python UDFs."""
