"""Operators that prepare text corpora for training language models.

Near-copy and repeated-passage removal, secret scans, archives, quality and
language scores, source mixing and sequence packing. Nothing else in the
library imports this package.
"""

from ampgrid.session import ship_by_value

# Executors run these functions without the package installed.
ship_by_value(__name__)
