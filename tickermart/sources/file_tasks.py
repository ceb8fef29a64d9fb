"""Write and copy whole files on executors, since Spark's built-in sinks do not support custom file names."""

import shutil
import sys
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

# Serialise this module with the task closure, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(folder_uri: str, files: Iterable[tuple[str, bytes]]) -> None:
    """Write each (name, content) pair as a file under `folder_uri`."""
    fs, folder_path = _resolve_filesystem(folder_uri)
    for name, content in files:
        if "/" in name:
            raise ValueError(f"{name!r} is not the name of a file in a flat folder.")
        with fs.open_output_stream(f"{folder_path}/{name}", compression=None) as stream:
            stream.write(content)


def copy_files(
    source_uri: str, target_uri: str, names: Iterable[tuple[str, str]]
) -> None:
    """Copy files between folders, given (source name, target name) pairs.

    Existing targets are skipped. Each copy is written to a temporary file and then renamed, so a
    partially written target is never visible.
    """
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source_uri
    ), _resolve_filesystem(target_uri)
    for source_name, target_name in names:
        if (
            target_fs.get_file_info(f"{target_path}/{target_name}").type
            != FileType.NotFound
        ):
            continue
        temp_path = f"{target_path}/.draft-{uuid.uuid4().hex}"
        with (
            source_fs.open_input_stream(
                f"{source_path}/{source_name}", compression=None
            ) as input_stream,
            target_fs.open_output_stream(temp_path, compression=None) as output_stream,
        ):
            shutil.copyfileobj(input_stream, output_stream)
        target_fs.move(temp_path, f"{target_path}/{target_name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
