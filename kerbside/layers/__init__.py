"""DataFrame transformations that define the contents of each warehouse table.

Writes are handled by the jobs in ``kerbside.plans`` and ``kerbside.streaming``.
"""
