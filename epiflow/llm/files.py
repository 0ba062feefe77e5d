"""Files named by path or URI, opened through Arrow's file systems, so the same
code reads and writes local folders, HDFS and object stores."""

from __future__ import annotations

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def listed(path: str, suffixes: tuple[str, ...]) -> list[tuple[str, int]]:
    """Path and size of the files below a folder (or of one file), hidden and
    unfinished ones left out, in order of their names."""
    system, root = file_system(path)
    found = system.get_file_info(root)
    if found.type != fs.FileType.File:
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
    else:
        found = [found]
    return sorted((f.path, f.size) for f in found if f.type == fs.FileType.File
                  and f.base_name.endswith(suffixes) and not f.base_name.startswith(("_", ".")))
