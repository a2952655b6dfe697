"""marketlens: customer and market analytics as Spark DataFrame jobs.

The package covers three studies that share one toolbox:

* churn of energy customers (profiling, price-history features, a random
  forest classifier and its scores),
* electric-vehicle market sizing (rankings, drill-downs, distributions and
  exponential growth forecasts),
* segmentation of a brand-perception survey (PCA, k-means, stability checks
  and Gaussian mixtures).

Every operator takes and returns Spark DataFrames or Columns; only bounded
things (vocabularies, centroids, model summaries) ever reach the driver.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value inside Python tasks.

    Grouped-map and batch functions (k-means fits, growth fits, sketches) run
    in executor Python workers. Pickling the package's code by value means
    those workers do not need marketlens installed or on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
