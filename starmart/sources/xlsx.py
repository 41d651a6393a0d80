"""Read the cells of a workbook's first sheet as strings, following ECMA-376. Runs on executors."""

import io
import math
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
# Custom format tokens that do not render the value: literals, padding, colours and locales.
_FORMAT_DECORATION = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _extract_text(item: Element) -> str:
    """Return the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    raw_text = "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), raw_text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_number(number: float) -> str:
    return format(Decimal(repr(number)).normalize(), "f") if number else "0"


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date."""
    custom_formats = {
        int(item.get("numFmtId")): item.get("formatCode")
        for item in styles.iterfind("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id not in custom_formats:
            return format_id in _DATE_FORMAT_IDS
        return bool(
            re.search(
                "[dmyhs]",
                _FORMAT_DECORATION.sub("", custom_formats[format_id]),
                re.IGNORECASE,
            )
        )

    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format(int(style.get("numFmtId", 0)))
    }


class FirstSheetReader:
    """Reader for the first sheet in a workbook's declared sheet order."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_part = self._related_parts("")["officeDocument"]
        workbook = self._xml(workbook_part)
        parts = self._related_parts(workbook_part)
        sheet = workbook.find("{*}sheets/{*}sheet")
        (relationship_id,) = [
            value for name, value in sheet.items() if name.endswith("}id")
        ]
        self._sheet_part = parts[relationship_id]
        string_items = (
            self._xml(parts["sharedStrings"]).iterfind("{*}si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_strings = [_extract_text(item) for item in string_items]
        self._date_styles = (
            _date_styles(self._xml(parts["styles"])) if "styles" in parts else set()
        )
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Yield ``(row_number, {column_number: value})`` for each non-empty row. Error cells become None."""
        row_number = 0
        for _, element in iterparse(self._archive.open(self._sheet_part)):
            if not element.tag.endswith("}row"):
                continue
            namespace = element.tag.removesuffix("row")
            row_number = int(element.get("r", row_number + 1))
            values, column = {}, 0
            for cell in element.findall(f"{namespace}c"):
                column = (
                    _parse_column_number(cell.get("r")) if cell.get("r") else column + 1
                )
                if (inline_string := cell.find(f"{namespace}is")) is not None:
                    values[column] = _extract_text(inline_string)
                elif raw_value := cell.findtext(f"{namespace}v"):
                    values[column] = self._value(
                        raw_value, cell.get("t", "n"), cell.get("s", "0")
                    )
            element.clear()
            if values:
                yield row_number, values

    def _value(self, raw_value: str, cell_type: str, style: str) -> str | None:
        match cell_type:
            case "n":
                return (
                    self._date(float(raw_value))
                    if style in self._date_styles
                    else _format_number(float(raw_value))
                )
            case "s":
                return self._shared_strings[int(raw_value)]
            case "b":
                return str(raw_value == "1")
            case "d":
                return (
                    datetime.fromisoformat(raw_value)
                    .replace(tzinfo=None)
                    .isoformat(" ", "seconds")
                )
            case "e":
                return None
        return raw_value

    def _date(self, days: float) -> str | None:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        try:
            return (
                epoch + timedelta(seconds=math.floor(days * 86400 + 0.5))
            ).isoformat(" ")
        except OverflowError:
            return None

    def _xml(self, part: str) -> Element:
        return fromstring(self._archive.read(part))

    def _related_parts(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for relationship in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/")
            targets[relationship.get("Id")] = targets[
                relationship.get("Type").rpartition("/")[2]
            ] = target
        return targets
