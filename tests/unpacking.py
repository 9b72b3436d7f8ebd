"""Slow, simple reference parsers for delivered files, independent of the library's parsers."""

import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from tillbook.schema import CUSTOMER_FIELDS, ORDER_FIELDS

_CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|((?!")[^,\r\n]*))(,|\r?\n|\Z)')


def _parse_csv_records(text: str) -> list[dict]:
    text = text.removeprefix("\N{BOM}")
    rows, row, position = [], [], 0
    while position < len(text) or row:
        if not (field_match := _CSV_FIELD.match(text, position)):
            return []
        quoted, unquoted, separator = field_match.groups()
        row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        position = field_match.end()
        if separator != ",":
            if len(row) > 1 or unquoted != "":
                rows.append(row)
            row = []
    header, *body = rows or [[]]
    if any(len(row) > len(header) for row in body):
        return []
    return [dict(zip(header, row + [""] * len(header))) for row in body]


def _parse_xml_records(text: str) -> list[dict]:
    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == node.ELEMENT_NODE
        ]

    def get_text(node):
        return (
            "".join(c.data for c in node.childNodes if isinstance(c, minidom.Text))
            or None
        )

    try:
        root = minidom.parseString(text).documentElement
    except ExpatError:
        return []
    orders = (
        element for element in get_child_elements(root) if element.tagName == "order"
    )
    return [
        {field.tagName: get_text(field) for field in get_child_elements(order)}
        for order in orders
    ]


def _parse_deliveries(
    shop: str, table_name: str, parser, fields: tuple[str, ...]
) -> list[tuple]:
    rows = []
    for file in (
        pq.read_table(f"{shop}/{table_name}.parquet").sort_by("file_name").to_pylist()
    ):
        records = parser(file["file_text"])
        if set(fields) <= set().union(*records):
            rows += [
                (file["file_name"], n, *map(r.get, fields))
                for n, r in enumerate(records)
            ]
    return rows


def delivered_customers(shop: str) -> list[tuple]:
    """Return the file name, record index and field values of each record in valid customer files."""
    return _parse_deliveries(
        shop, "customer_csv_files", _parse_csv_records, CUSTOMER_FIELDS
    )


def delivered_lines(shop: str) -> list[tuple]:
    """Return the file name, record index and field values of each record in valid order files."""
    return _parse_deliveries(shop, "order_xml_files", _parse_xml_records, ORDER_FIELDS)
