"""DataFrame operators that Spark does not provide, designed to handle heavily skewed keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]
