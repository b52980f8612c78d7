"""``mapInArrow`` functions that access landing files from Spark tasks.

Spark's built-in reader requires one schema for all files in a scan, ignores empty files and keeps
partial rows from corrupt files. None of this is acceptable for landing files, so they are read
with Arrow. These functions only list, download, write and decode files.
"""

import io
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError, URLError
from urllib.parse import quote, unquote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Arrow filesystem class names by URI scheme.
_FILE_SYSTEMS = {
    "file": "LocalFileSystem",
    "gs": "GcsFileSystem",
    "hdfs": "HadoopFileSystem",
    "s3": "S3FileSystem",
}

# Exceptions that Arrow raises for invalid Parquet data.
_CORRUPT_FILE_ERRORS = (
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
    pa.ArrowIndexError,
    OSError,
    UnicodeError,
)

_NEEDS_ESCAPE_PATTERN = re.compile(r"(%[+=])*\.{0,2}")

_ENTRIES_PER_BATCH = 10_000

# Limit the batches buffered for concatenation, since even a one-row batch takes tens of kilobytes.
_MAX_PENDING_BATCHES = 128

_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "is_folder": pa.bool_(), "size": pa.int64()}
)
_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "status": pa.string(),
        "rows_landed": pa.int64(),
        "error": pa.string(),
    }
)
_COLUMN_METADATA_SCHEMA = pa.schema(
    {
        "updated_at": pa.timestamp("us"),
        "column_name": pa.string(),
        "arrow_type": pa.string(),
        "row_count": pa.int64(),
    }
)


@dataclass(frozen=True, repr=False)
class FileStore:
    """A directory handle for Spark tasks. ``options`` configure the Arrow filesystem for ``uri``."""

    uri: str
    options: Mapping[str, object]

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the filesystem and the directory's path within it."""
        # Hadoop uses the s3a scheme for S3, while Arrow uses s3.
        uri = re.sub(r"^s3a:", "s3:", self.uri)
        if not self.options:
            return fs.FileSystem.from_uri(uri)
        scheme, authority, path, *_ = urlsplit(uri)
        bucket = authority if scheme in ("s3", "gs") else ""
        return getattr(fs, _FILE_SYSTEMS[scheme])(**self.options), bucket + unquote(
            path
        )


def _to_storage_path(root: str, object_path: str) -> str:
    """Convert an object path to an escaped storage path under ``root``.

    Object stores allow empty, ``.`` and ``..`` segments, as in directory markers and leading
    slashes. Filesystems do not, so these are prefixed with ``%+`` (directories) or ``%=`` (files).
    """

    def escape(segment: str, prefix: str) -> str:
        return prefix + segment if _NEEDS_ESCAPE_PATTERN.fullmatch(segment) else segment

    *parents, name = object_path.split("/")
    return posixpath.join(
        root, *[escape(parent, "%+") for parent in parents], escape(name, "%=")
    )


def _to_object_path(root: str, storage_path: str) -> str:
    parts = posixpath.relpath(storage_path, root).split("/")
    return "/".join(
        part[2:] if _NEEDS_ESCAPE_PATTERN.fullmatch(part) else part for part in parts
    )


def _iter_records(batches: Batches) -> Iterator[dict]:
    """Yield rows individually so that only one file's content is copied at a time."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def expand_folders(store: FileStore, recursive: bool, entries: Batches) -> Batches:
    """Replace each directory entry with its contents, and pass file entries through.

    Directory paths end in a slash, except for the root, whose path is empty.
    """
    filesystem, root = store.open()

    def iter_entries() -> Iterator[dict]:
        for entry in _iter_records(entries):
            dir_path = posixpath.dirname(_to_storage_path(root, entry["file_path"]))
            if not entry["is_folder"]:
                yield entry
            elif filesystem.get_file_info(dir_path).type == fs.FileType.Directory:
                for info in filesystem.get_file_info(
                    fs.FileSelector(dir_path, recursive=recursive)
                ):
                    path = _to_object_path(root, info.path) + (
                        "" if info.is_file else "/"
                    )
                    yield {
                        "file_path": path,
                        "is_folder": not info.is_file,
                        "size": info.size,
                    }

    listing = iter_entries()
    while batch := list(islice(listing, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _LISTING_SCHEMA)


def _create_parent_dirs(filesystem: fs.FileSystem, root: str, object_path: str) -> str:
    """Create an object's parent directories and return its storage path."""
    storage_path = _to_storage_path(root, object_path)
    filesystem.create_dir(posixpath.dirname(storage_path))
    return storage_path


def store_objects(store: FileStore, objects: Batches) -> Batches:
    """Write each object's ``content`` to its ``file_path``. Retries are idempotent."""
    filesystem, root = store.open()
    for batch in objects:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            with filesystem.open_output_stream(
                _create_parent_dirs(filesystem, root, path), None
            ) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["file_path"])


def _is_not_found(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code == 404
    return isinstance(error, URLError) and isinstance(error.reason, FileNotFoundError)


def download_files(
    store: FileStore, drafts: FileStore, base_url: str, timeout: float, wanted: Batches
) -> Batches:
    """Download each ``file_name`` to its ``folder``, staging it in ``drafts`` until complete."""
    (filesystem, root), (_, staging_dir) = store.open(), drafts.open()
    for request in _iter_records(wanted):
        result = {"folder": request["folder"], "status": "landed", "rows_landed": 0}
        temp_path = _create_parent_dirs(filesystem, staging_dir, uuid.uuid4().hex)
        sink = filesystem.open_output_stream(temp_path)
        try:
            with sink, urlopen(
                f"{base_url}/{quote(request['file_name'])}", timeout=timeout
            ) as source:
                shutil.copyfileobj(source, sink)
            result["rows_landed"] = pq.read_metadata(
                temp_path, filesystem=filesystem
            ).num_rows
        except (*_CORRUPT_FILE_ERRORS, HTTPException) as error:
            result["status"] = "not_found" if _is_not_found(error) else "failed"
            result["error"] = ascii(error)
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(
                temp_path,
                _create_parent_dirs(
                    filesystem, root, request["folder"] + request["file_name"]
                ),
            )
        yield pa.RecordBatch.from_pylist([result], _FETCH_RESULT_SCHEMA)


class _StorageErrorGuard(io.RawIOBase):
    """File wrapper that fails the task on storage read errors so that Spark retries it.

    Arrow also raises ``OSError`` for corrupt content. Without this wrapper, a dropped
    connection would cause a valid file to be skipped as corrupt.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise RuntimeError("the landing folder could not be read") from error


def _unwrap_dictionary_type(data_type: pa.DataType) -> pa.DataType:
    return data_type.value_type if pa.types.is_dictionary(data_type) else data_type


def _is_text(data_type: pa.DataType) -> bool:
    return str(data_type).removeprefix("large_").removesuffix("_view") in (
        "string",
        "binary",
    )


def _try_cast(values: pa.Array, target_type: pa.DataType) -> pa.Array | None:
    """Cast values to doubles or UTC timestamps, or return None if their type is incompatible."""
    dtype = values.type
    if pa.types.is_timestamp(target_type):
        can_cast = pa.types.is_timestamp(dtype) or pa.types.is_date(dtype)
    elif pa.types.is_decimal(dtype):
        # Cast via string to get the nearest double, which a direct cast does not guarantee.
        return values.cast(pa.string()).cast(target_type)
    else:
        can_cast = (
            pa.types.is_integer(dtype)
            or pa.types.is_floating(dtype)
            or pa.types.is_boolean(dtype)
        )
    return values.cast(target_type, safe=False) if can_cast else None


def _open_parquet(source: io.IOBase | pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(source, coerce_int96_timestamp_unit="us")


def describe_objects(objects: Batches) -> Batches:
    """Yield one metadata row per top-level column of each fully readable file in ``content``."""
    for batch in objects:
        metadata_rows = []
        for content, updated_at in zip(batch["content"], batch["updated_at"]):
            try:
                file = _open_parquet(pa.BufferReader(content.as_buffer()))
                num_rows = sum(
                    chunk.num_rows for chunk in file.iter_batches(use_threads=False)
                )
                columns = {
                    (field.name, str(_unwrap_dictionary_type(field.type)))
                    for field in file.schema_arrow
                }
            except _CORRUPT_FILE_ERRORS:
                continue
            metadata_rows += [(updated_at, *column, num_rows) for column in columns]
        if metadata_rows:
            yield pa.record_batch(
                list(zip(*metadata_rows)), schema=_COLUMN_METADATA_SCHEMA
            )


@dataclass(frozen=True)
class ParquetDecoder:
    """Decodes Parquet files with arbitrary schemas and aligns their rows to ``schema``.

    Input file metadata, such as the path, is copied to each of the file's rows. A file that
    cannot be decoded yields one row with ``error`` set, possibly after some decoded rows.

    Unmapped columns are also read to detect corruption. With ``inspect``, a batch without mapped
    text columns is reduced to its rows with infinite values, plus one placeholder row whose
    ``stands_for`` column counts the omitted rows.
    """

    schema: pa.Schema
    feeds: Mapping[str, str]
    text_columns: Mapping[str, str]
    batch_rows: int
    inspect: bool

    def read_parts(self, store: FileStore, splits: Batches) -> Batches:
        """Decode splits of stored files. Row groups are assigned to a file's splits round-robin."""
        filesystem, root = store.open()

        def decode_splits() -> Batches:
            for split in _iter_records(splits):
                with filesystem.open_input_file(
                    _to_storage_path(root, split["file_path"])
                ) as file:
                    yield from self._decode(
                        split, _StorageErrorGuard(file), split["part"], split["parts"]
                    )

        return self._regrouped(decode_splits())

    def read_objects(self, objects: Batches) -> Batches:
        """Decode files whose bytes are in the ``content`` column."""
        return self._regrouped(
            batch
            for record in _iter_records(objects)
            for batch in self._decode(record, pa.BufferReader(record["content"]), 0, 1)
        )

    def _decode(
        self, metadata: dict, source: io.IOBase, split_index: int, num_splits: int
    ) -> Batches:
        try:
            file = _open_parquet(source)
            source_names = file.schema_arrow.names
            column_map = {
                self.feeds[name]: name for name in source_names if name in self.feeds
            }
            row_groups = range(split_index, file.num_row_groups, num_splits)
            for raw in file.iter_batches(
                self.batch_rows, row_groups, use_threads=False
            ):
                columns = self._aligned(raw, column_map)
                if self.inspect and columns.keys().isdisjoint(
                    self.text_columns.values()
                ):
                    yield from self._condensed(metadata, raw.num_rows, columns)
                else:
                    yield self._batch(metadata, raw.num_rows, columns)
        except _CORRUPT_FILE_ERRORS as error:
            yield self._batch(metadata | {"error": ascii(error)}, 1, {})

    def _condensed(
        self, metadata: dict, num_rows: int, columns: dict[str, pa.Array]
    ) -> Batches:
        masks = [
            pc.is_inf(values)
            for values in columns.values()
            if pa.types.is_floating(values.type)
        ]
        has_inf = reduce(pc.or_kleene, masks, pa.repeat(False, num_rows))
        yield self._batch(
            metadata | {"stands_for": num_rows - has_inf.true_count}, 1, {}
        )
        if has_inf.true_count:
            filtered_columns = {
                name: values.filter(has_inf) for name, values in columns.items()
            }
            yield self._batch(metadata, has_inf.true_count, filtered_columns)

    def _aligned(
        self, raw: pa.RecordBatch, column_map: Mapping[str, str]
    ) -> dict[str, pa.Array]:
        raw_columns = dict(zip(raw.schema.names, raw.columns))
        columns = {}
        for target, source in column_map.items():
            values = raw_columns[source].cast(
                _unwrap_dictionary_type(raw_columns[source].type)
            )
            if _is_text(values.type):
                columns[self.text_columns[target]] = values.cast(
                    pa.string(), safe=False
                )
            elif (
                cast_values := _try_cast(values, self.schema.field(target).type)
            ) is not None:
                columns[target] = cast_values
        return columns

    def _batch(
        self, metadata: dict, num_rows: int, columns: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        def build_column(field: pa.Field) -> pa.Array:
            if field.name in metadata:
                return pa.repeat(pa.scalar(metadata[field.name], field.type), num_rows)
            return (
                columns[field.name]
                if field.name in columns
                else pa.nulls(num_rows, field.type)
            )

        return pa.RecordBatch.from_arrays(
            list(map(build_column, self.schema)), schema=self.schema
        )

    def _regrouped(self, batches: Iterable[pa.RecordBatch]) -> Batches:
        """Concatenate small batches, since each transfer to the JVM has a fixed overhead."""
        pending_batches, num_rows = [], 0
        for batch in batches:
            pending_batches.append(batch)
            num_rows += batch.num_rows
            if (
                num_rows >= self.batch_rows
                or len(pending_batches) == _MAX_PENDING_BATCHES
            ):
                yield pa.concat_batches(pending_batches)
                pending_batches, num_rows = [], 0
        if pending_batches:
            yield pa.concat_batches(pending_batches)
