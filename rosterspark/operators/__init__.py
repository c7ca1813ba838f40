"""DataFrame -> DataFrame operators of the hiring model.

Each operator is a declarative composition of Spark built-ins so Catalyst can
prune, push filters down and plan partial aggregation before every shuffle.
"""
