"""Build feature vectors from columns. The stages can be chained in a ``pyspark.ml.Pipeline``."""
