"""Reading and writing tables."""

from quillstat.sources.tables import read_table, table_path
from quillstat.sources.versions import latest_version, read_latest, write_version
from quillstat.sources.views import open_views, publish_view, stage_table, store_views

__all__ = [
    "read_table",
    "table_path",
    "write_version",
    "latest_version",
    "read_latest",
    "open_views",
    "publish_view",
    "store_views",
    "stage_table",
]
