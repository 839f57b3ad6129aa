"""rankwise: distributed cleaning, imputation, regression and PCA of ranking tables on Spark.

Every operator takes and returns Spark DataFrames (or fitted MLlib models); only
statistics and model parameters ever reach the Spark driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle rankwise functions by value, so Python workers need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
