"""DataFrame -> DataFrame operators. None of them runs an action except the
size check in ``joins.bounded_broadcast``, which counts at most a few rows of
a dimension."""
