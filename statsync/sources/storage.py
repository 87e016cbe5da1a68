"""File-system access by URI for the driver and for executor tasks.

pyarrow's file systems cover local paths, HDFS and object stores behind one
interface, so the same code reaches a local test folder or a bucket.
"""

from __future__ import annotations

import pyarrow.fs as pafs


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI; a bare path is a local path.

    s3a:// and s3n://, Hadoop's names of S3, are understood.
    """
    if uri.startswith(("s3a://", "s3n://")):
        uri = "s3" + uri[3:]
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def join(root: str, *parts: str) -> str:
    """Join path parts with single slashes."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def make_dirs(uri: str) -> None:
    """Create a folder and its parents."""
    fs, path = resolve(uri)
    fs.create_dir(path, recursive=True)


def exists(uri: str) -> bool:
    """Whether a file or folder exists."""
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def is_file(uri: str) -> bool:
    """Whether a path is a regular file."""
    fs, path = resolve(uri)
    return fs.get_file_info(path).type == pafs.FileType.File


def list_dir(uri: str) -> list[pafs.FileInfo]:
    """Entries of a folder; a missing folder has none."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return []
    return fs.get_file_info(pafs.FileSelector(path, recursive=False))


def delete_file(uri: str) -> bool:
    """Delete one file; returns whether it existed.  A missing file is not an error."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return False
    fs.delete_file(path)
    return True


def complete_folders(root: str) -> list[str]:
    """Names of the folders directly under root that hold Spark's completion marker; their data files are not listed."""
    fs, _ = resolve(root)
    folders = [info for info in list_dir(root) if info.type == pafs.FileType.Directory]
    markers = fs.get_file_info([f"{info.path}/_SUCCESS" for info in folders])
    return sorted(f.base_name for f, m in zip(folders, markers, strict=True) if m.type == pafs.FileType.File)


def read_first_line(uri: str, chunk: int = 1 << 16) -> str:
    """First line of a text file, however long, read without the rest of the file."""
    fs, path = resolve(uri)
    head = b""
    with fs.open_input_stream(path) as f:
        while b"\n" not in head and (more := f.read(chunk)):
            head += more
    return head.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8")
