"""Sources and sinks: staged CSV files, stage listings, seeds and Parquet tables."""
from stratum.sources.records import read_records
from stratum.sources.tables import (append_rows, as_view, materialize, read_source,
                                    write_table)

__all__ = [
    "append_rows", "as_view",
     "materialize", "read_records", "read_source",
     "write_table",
]
