"""Expected job results for a dataset, computed from the SQL or row-by-row reference implementation."""

from functools import cache

import duckdb
import pyarrow as pa
from postpulse.schemas import TABLES
from tests.support import datasets

_read_tables_cached = cache(datasets.read_tables)
