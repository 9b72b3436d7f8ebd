"""Parse delivered files into records. This module runs inside Spark tasks.

Spark's built-in readers apply one header to all files and reject records individually. Each
delivered file has its own header and is accepted or rejected as a whole, which requires per-file
parsing. Files are read incrementally, so a task needs little more memory than the file's size.
"""

import csv
import io
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, zip_longest
from xml.etree import ElementTree

import pyarrow as pa

LOADED = "loaded"
MALFORMED = "malformed"
MISSING_COLUMNS = "missing_columns"
RECORDS_PER_BATCH = 10_000
XML_BYTES_PER_STEP = 2**16

Record = dict[str, str | None]
# Parses a file's UTF-8 content into its header columns, if any, and its records.
Splitter = Callable[[bytes], tuple[list[str], Iterator[Record]]]


class MalformedFileError(ValueError):
    """Raised when a file's content is not in the expected format."""


def split_csv(content: bytes) -> tuple[list[str], Iterator[Record]]:
    """Parse a CSV file into its header and records. Duplicate column names keep the first value."""
    rows = _iter_csv_rows(content)
    header = next(rows, None)
    if header is None:
        raise MalformedFileError("there is no header")

    def to_record(row: list[str]) -> Record:
        if len(row) > len(header):
            raise MalformedFileError("a record has more fields than the header")
        record: Record = {}
        for name, value in zip_longest(header, row, fillvalue=""):
            record.setdefault(name, value)
        return record

    return header, map(to_record, rows)


def _iter_csv_rows(content: bytes) -> Iterator[list[str]]:
    """Yield CSV rows, skipping blank lines."""
    stream = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    last_line = ""

    def iter_lines() -> Iterator[str]:
        nonlocal last_line
        # The empty sentinel line parses as an empty row unless a quoted field is still open.
        for last_line in chain(stream, [""]):
            yield last_line

    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    for row in csv.reader(iter_lines()):
        if last_line.strip(" \t\r\n"):
            yield row
        elif row and not last_line:
            raise MalformedFileError("a quoted field is not closed")


def split_xml(content: bytes) -> tuple[list[str], Iterator[Record]]:
    """Parse the `order` elements directly under the root. Duplicate tags keep the last value."""
    orders = (
        element for element in _iter_root_children(content) if element.tag == "order"
    )
    return [], ({field.tag: field.text for field in order} for order in orders)


def _iter_root_children(content: bytes) -> Iterator[ElementTree.Element]:
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder, encoding="utf-8")
    try:
        for offset in range(0, len(content), XML_BYTES_PER_STEP):
            parser.feed(content[offset : offset + XML_BYTES_PER_STEP])
            for root in document:
                # The last child may not be fully parsed yet.
                yield from root[:-1]
                del root[:-1]
        parser.close()
    except ElementTree.ParseError as error:
        raise MalformedFileError(str(error)) from error
    yield from document[0]


def parse_batches(
    batches: Iterator[pa.RecordBatch],
    split: Splitter,
    required: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Parse batches of (name, delivery time, content) into each file's status row and records."""
    for batch in batches:
        for file_name, delivered_micros, content in zip(*batch.columns):
            file_metadata = {
                "file_name": file_name.as_py(),
                "delivered_micros": delivered_micros.as_py(),
            }
            yield from _parse_file(
                content.as_py(), file_metadata, split, required, schema
            )


def _parse_file(
    content: bytes,
    file_metadata: dict,
    split: Splitter,
    required: Sequence[str],
    schema: pa.Schema,
) -> list[pa.RecordBatch]:
    def to_record_batch(rows: Sequence[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    def build_status_batch(status: str, **details: object) -> pa.RecordBatch:
        return to_record_batch([{**file_metadata, "status": status, **details}])

    def to_row(index: int, record: Record) -> dict:
        seen_columns.update(record)
        fields = {field: record.pop(field, None) for field in required}
        return {
            **file_metadata,
            "record_index": index,
            **fields,
            "extra": list(record.items()),
        }

    try:
        header, records = split(content)
        seen_columns = set(header)
        rows = (to_row(index, record) for index, record in enumerate(records))
        batches = [to_record_batch(chunk) for chunk in batched(rows, RECORDS_PER_BATCH)]
    except (MalformedFileError, UnicodeDecodeError) as error:
        return [build_status_batch(MALFORMED, problem=str(error))]
    if missing := sorted(set(required) - seen_columns):
        return [build_status_batch(MISSING_COLUMNS, missing_columns=",".join(missing))]
    return [build_status_batch(LOADED, columns=sorted(seen_columns)), *batches]
