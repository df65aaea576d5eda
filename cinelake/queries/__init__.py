"""Entry points for all jobs and analyses, each taking a session and a folder of input tables.

A query takes `(spark, data_dir)` and returns a DataFrame without array columns. Queries that write
also take an `output` destination and return the data read back from it. If `output` is omitted,
they write to a new folder under the cluster's shared folder. A streaming query runs until all
available input is processed, and resumes from its checkpoint when rerun with the same `output`.

`cinelake.plans.catalog` defines which movies are clean, genre-checked, rankable and distinct.
`sql/` specifies the result of each exact query in DuckDB SQL; see `statements`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cinelake.queries import (
    catalog,
    genres,
    learning,
    people,
    reports,
    service,
    streams,
)
