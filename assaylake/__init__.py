"""Curation of landed bioactivity records on Spark.

Column functions live in ``assaylake.functions``, table operators in ``assaylake.operators``,
table readers and writers in ``assaylake.sources``, the jobs built from them in
``assaylake.plans`` and continuous versions of the activity jobs in ``assaylake.streaming``.
"""

__version__ = "0.1.0"
