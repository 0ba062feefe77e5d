"""Table access: declared-schema scans, snapshot writes, file inventories."""

from epiflow.sources.files import upload_inventory
from epiflow.sources.tables import (
    checkpoint_dir,
    empty_table,
    prepare,
    read_table,
    shared_dir,
    ship_library,
    stream_path,
    table_path,
    use_utc,
    write_snapshot,
)
