"""Binary file I/O between Spark tasks and the landing folder.

These functions run on the executors, inside `mapInArrow`. Spark has no writer for a file's exact bytes, and its
`binaryFile` reader skips empty files and cannot read part of a large one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

# Keep batches small, because a worker holds several copies of each: the bytes read, the Arrow array and the output.
_BATCH_BYTES = 1 << 20
_LOOKAHEAD_BYTES = 64 << 10


def write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's `content` to its `file_name` and yield the rows without the `content` column.

    Writes are atomic and idempotent, so a task can safely be retried.
    """
    filesystem, root = _open(folder)
    for batch in batches:
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            path = _join_path(root, name)
            if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                temp_path = _join_path(root, f".pending-{uuid4().hex}")
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, path)
                continue
            with filesystem.open_input_file(path) as file:
                if not file.read_buffer().equals(content.as_buffer()):
                    raise FileExistsError(
                        f"{name} has already been delivered with other content"
                    )
        yield batch.drop_columns(["content"])


def read_ranges(
    folder: str, digest_bytes: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add `content` to each row: the lines of its file that begin in the byte range [`start`, `stop`).

    A missing file or a `size_bytes` mismatch raises an error unless `digest_bytes` is set. If it is set, such files
    get null content, and each row also gets the `digests` of the blocks of that size that begin in its range.
    """
    filesystem, root = _open(folder)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for end, row in enumerate(
            batch.select(["file_name", "size_bytes", "start", "stop"]).to_pylist(),
            start=1,
        ):
            buffer.append(
                _read_range(
                    filesystem,
                    _join_path(root, row.pop("file_name")),
                    digest_bytes,
                    **row,
                )
            )
            buffered_bytes += len(buffer[-1][0] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                contents, digests = zip(*buffer, strict=True)
                rows = batch[end - len(buffer) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                yield (
                    rows.append_column(
                        "digests", pa.array(digests, pa.list_(pa.string()))
                    )
                    if digest_bytes
                    else rows
                )
                buffer, buffered_bytes = [], 0


def _read_range(
    filesystem: fs.FileSystem,
    path: str,
    digest_bytes: int | None,
    size_bytes: int,
    start: int,
    stop: int,
) -> tuple[bytes | None, list[str]]:
    if filesystem.get_file_info(path).size != size_bytes:
        if not digest_bytes:
            raise OSError(
                f"{path} no longer has the {size_bytes} bytes that were validated"
            )
        return None, []
    with filesystem.open_input_file(path) as file:
        block_starts = (
            range(start + -start % digest_bytes, min(stop, size_bytes), digest_bytes)
            if digest_bytes
            else ()
        )
        digests = [
            sha256(file.read_at(min(digest_bytes, size_bytes - pos), pos)).hexdigest()
            for pos in block_starts
        ]
        start, stop = _find_next_line_start(file, start), _find_next_line_start(
            file, stop
        )
        return file.read_at(stop - start, start), digests


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), _LOOKAHEAD_BYTES):
        newline_index = file.read_at(_LOOKAHEAD_BYTES, position).find(b"\n")
        if newline_index >= 0:
            return position + newline_index + 1
    return file.size()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))


def _join_path(root: str, name: str) -> str:
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"not the name of a file: {name!r}")
    return f"{root}/{name}"
