"""The ``warc`` Spark data source. Works with any file system supported by PyArrow."""

from __future__ import annotations

import io
import operator
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.llm.warc_format import Record, encode_record, read_records

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "file": "string",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_head": "binary",
    "payload": "binary",
}

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

_SUFFIXES = (".warc", ".warc.gz")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_BUFFER_BYTES = 1 << 18
_BATCH_BYTES = 1 << 22
_ROW_BYTES = 1 << 10


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = tuple(COLUMNS),
    partition_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the WARC file at ``path``, or all WARC files under it, with one row per record.

    Filters on the record type, other header columns, ``file`` and ``http_status`` are pushed down, so payloads of
    filtered-out records are not decoded. Spark does not prune columns for Python data sources, so pass ``columns``
    explicitly: omitting ``payload`` skips payload decoding. Spark also keeps one set of pushed filters per load, so
    call this function separately for each scan of the archives in a query.

    Whole files are bin-packed into partitions of up to ``partition_bytes``. Missing headers are null. Empty files and
    directories produce no rows; a corrupt file raises an error that includes its path.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(
        _build_schema({"content_length", *columns})
    )
    records_df = reader.load(
        path,
        partitionBytes=partition_bytes,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    # An always-true filter forces each query to push down its own filters instead of inheriting the previous query's.
    return records_df.where(F.col("content_length") >= 0).select(*columns)


def write_warc(
    records_df: DataFrame, path: str, compress: bool = True, file_bytes: int = 128 << 20
) -> None:
    """Append ``records_df`` to the directory ``path`` in files of about ``file_bytes``. Nothing is overwritten.

    Each record's headers come from the non-null ``HEADER_COLUMNS`` present and any extra ``headers``, with control
    characters percent-encoded. Its block is ``http_head`` followed by ``payload``, treating null as empty. Other
    columns are ignored. Files stay hidden until all tasks succeed, so task retries do not create duplicate records.
    """
    _register_data_source(records_df.sparkSession)
    output_df = records_df.select(
        *(name for name in COLUMNS if name in records_df.columns)
    )
    output_df.write.format("warc").mode("append").save(
        path, compress=compress, fileBytes=file_bytes
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {COLUMNS[name]}" for name in sorted(columns, key=list(COLUMNS).index)
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), posixpath.abspath(re.sub("^file:/*", "/", path))
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


class WarcDataSource(datasource.DataSource):
    """Python data source for WARC files. See ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode append")
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("fileBytes", 128 << 20)),
        )


@dataclass
class WarcPartition(datasource.InputPartition):
    paths: list[str]


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


def _filter_to_predicate(
    condition: datasource.Filter,
) -> tuple[str, Callable[[object], bool | None]] | None:
    """Convert a filter to (column, predicate) with SQL null semantics, or return None if it cannot be pushed down."""
    if isinstance(condition, datasource.Not):
        if (child := _filter_to_predicate(condition.child)) is None:
            return None
        column, predicate = child
        return column, lambda value: (
            None if (result := predicate(value)) is None else not result
        )
    column = ".".join(condition.attribute)
    if COLUMNS.get(column) not in ("string", "long", "int"):
        return None
    match condition:
        case datasource.IsNull():
            return column, lambda value: value is None
        case datasource.IsNotNull():
            return column, lambda value: value is not None
        case datasource.EqualNullSafe(value=operand):
            return column, lambda value: value == operand
        case datasource.In(value=operand) if None not in operand:
            return column, lambda value: None if value is None else value in operand
    if (compare := _COMPARISONS.get(type(condition))) and condition.value is not None:
        return column, lambda value: (
            None if value is None else compare(value, condition.value)
        )
    return None


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, min_partitions: int
    ):
        self._file_system, self._root = _resolve_path(path)
        self._layout = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._predicates = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            if predicate := _filter_to_predicate(condition):
                self._predicates.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[WarcPartition]:
        """Bin-pack files, largest first, into partitions small enough to use every task slot."""
        root = self._file_system.get_file_info(self._root)
        files = [root] if root.is_file else filter(self._is_archive, self._list())
        files = sorted(
            (file for file in files if self._accepts({"file": file.path})),
            key=lambda file: -file.size,
        )
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        partitions, current_bytes = [WarcPartition([])], 0
        for file in files:
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.paths)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._layout)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._layout)

    def _list(self) -> list:
        return self._file_system.get_file_info(FileSelector(self._root, recursive=True))

    def _is_archive(self, file) -> bool:
        is_hidden = any(
            part.startswith((".", "_"))
            for part in file.path.removeprefix(self._root).split("/")
        )
        return file.is_file and file.path.endswith(_SUFFIXES) and not is_hidden

    def _accepts(self, partial_row: dict) -> bool:
        """Return whether ``partial_row`` passes all pushed-down filters on the columns it contains."""
        return all(
            predicate(partial_row[column])
            for column, predicate in self._predicates
            if column in partial_row
        )

    def _read_file(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            self._file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                yield from filter(
                    None, (self._row(record, path) for record in read_records(file))
                )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _row(self, record: Record, path: str) -> dict | None:
        row = {
            column: record.headers.get(header.lower())
            for column, header in HEADER_COLUMNS.items()
        }
        row |= {
            "content_length": record.length,
            "file": path,
            "headers": record.headers,
        }
        if not self._accepts(row):
            return None
        row["http_head"] = http_head = record.read_http_head()
        row["http_status"] = (
            int(status_match[1])
            if (status_match := _HTTP_STATUS.match(http_head or b""))
            else None
        )
        if not self._accepts({"http_status": row["http_status"]}):
            return None
        if "payload" in self._layout.names:
            row["payload"] = record.read_rest()
        return row


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, path: str, compress: bool, file_bytes: int):
        self._file_system, self._root = _resolve_path(path)
        self._compress = compress
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid.uuid4().hex}{_SUFFIXES[self._compress]}")
            self._file_system.create_dir(self._root)
            with self._file_system.open_output_stream(
                self._draft(file_names[-1]), None, _BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        self._file_system.create_dir(self._root)
        for file_name in chain.from_iterable(message.names for message in messages):
            self._file_system.move(
                self._draft(file_name), posixpath.join(self._root, file_name)
            )

    def _draft(self, file_name: str) -> str:
        return posixpath.join(self._root, f".{file_name}")

    def _encode(self, row: dict) -> bytes:
        headers = {
            header: row[column]
            for column, header in HEADER_COLUMNS.items()
            if column in row
        }
        reserved_headers = {"content-length", *map(str.lower, headers)}
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_headers
        }
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_record(
            headers, block, zlib.Z_BEST_SPEED if self._compress else None
        )
