"""Spark jobs for lending and circulation data.

Reports, data-quality checks, set-based mutations and stock tracking over a
library's catalog, members, loans, holds and loan change feed, written as
DataFrame transformations that run unchanged from a laptop to a cluster.
"""

__all__ = ["schema"]
