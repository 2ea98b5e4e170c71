"""Preprocess, validate, model and forecast price series with Apache Spark.

``plans`` and ``streaming`` contain the jobs. They read through ``sources``, write through ``sinks`` and are
composed of ``operators`` (DataFrame transformations), ``functions`` (column expressions) and ``models``.
"""

__version__ = "0.1.0"
