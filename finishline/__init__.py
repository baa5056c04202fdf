"""Course-completion analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``models``
the training code; all three take column names as arguments. ``learners`` configures them for
the learner export, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

__version__ = "0.2.0"
