"""Extract values from Spark ML vectors without a Python UDF."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column

from loanlens.functions.numeric import as_column


def positive_probability(probability: Column | str = "probability") -> Column:
    """Return the positive-class (label 1) probability from a binary classifier's probability vector."""
    return vector_to_array(as_column(probability))[1]
