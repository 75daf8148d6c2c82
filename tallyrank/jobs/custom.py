"""Support for custom jobs, which the CLI loads by qualified name."""

import pkgutil
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Job(ABC):
    """Base class for custom jobs. ``tallyrank my.module.MyJob ...`` creates and runs a job once."""

    def __init__(self, arguments: Sequence[str]):
        """Store the raw arguments that follow the job name. Subclasses can raise to reject them."""
        self.arguments = list(arguments)

    @abstractmethod
    def run(self, spark: SparkSession) -> object:
        """Run the job."""


def load_custom_job(name: str, arguments: Sequence[str]) -> Job:
    """Import and instantiate the named ``Job`` subclass. Other objects are never called."""
    job_class = pkgutil.resolve_name(name)
    if not (isinstance(job_class, type) and issubclass(job_class, Job)):
        raise TypeError(f"it is no subclass of {Job.__module__}.{Job.__name__}")
    return job_class(arguments)
