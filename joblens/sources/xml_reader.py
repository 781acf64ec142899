"""Parse XML strings into nested columns using a declarative layout.

Spark's ``from_xml`` is unsuitable here: it reports a document as corrupt once an attribute nears
a megabyte (as screenshots can), accepts trailing content after the root element, and has no schema
for trees of unknown depth. Instead, each Arrow batch is parsed once with the standard library's
C parser, and all downstream processing uses regular DataFrame operations.
"""

import hashlib
import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from joblens.operators.partitioning import limit_input_batches

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

XML_ERROR = "xml_error"

# Flush after this much input text, since parsed documents are many times larger as Python objects.
_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Elements:
    """An array column of the elements matching ``path`` under their parent, in document order.

    ``path`` is an ElementTree path; ``|`` separates alternatives. Each element becomes a struct of
    its ``attributes`` (``prefix:name`` matches any namespace and is renamed ``prefix_name``) and
    its ``parts``. If ``nested`` is set, descendants with that tag are flattened in depth-first order.
    """

    path: str
    attributes: str = ""
    parts: Mapping[str, "Elements"] = field(default_factory=dict)
    nested: str | None = None

    @cached_property
    def prefixed(self) -> list[list[str]]:
        return [name.split(":") for name in self.attributes.split() if ":" in name]

    @cached_property
    def tags(self) -> list[str] | None:
        """The tags of a simple ``parent/child`` path without ``nested``, otherwise None."""
        segments = self.path.split("/")
        return (
            segments
            if self.nested is None and all(map(str.isalnum, segments))
            else None
        )


Layout = Mapping[str, Elements]


def layout_to_schema(layout: Layout, attributes: str = "") -> StructType:
    """Convert a layout to a Spark schema."""
    string_fields = [
        StructField(name.replace(":", "_"), StringType()) for name in attributes.split()
    ]
    array_fields = [
        StructField(name, ArrayType(layout_to_schema(spec.parts, spec.attributes)))
        for name, spec in layout.items()
    ]
    return StructType(string_fields + array_fields)


def prune_layout(layout: Layout, part_names: Collection[str]) -> Layout:
    """Prune the layout to the parts in ``part_names`` and their ancestors."""
    pruned = {
        name: replace(spec, parts=prune_layout(spec.parts, part_names))
        for name, spec in layout.items()
    }
    return {
        name: spec for name, spec in pruned.items() if name in part_names or spec.parts
    }


def _find_elements(
    parent: ElementTree.Element, spec: Elements
) -> list[ElementTree.Element]:
    if tags := spec.tags:
        # Fast path: ElementTree matches a single tag in C, but evaluates paths in Python.
        matches = parent.findall(tags[0])
        for tag in tags[1:]:
            matches = [child for element in matches for child in element.findall(tag)]
        return matches
    matches = [match for path in spec.path.split("|") for match in parent.findall(path)]
    if spec.nested is None:
        return matches
    flattened, stack = [], matches[::-1]
    while stack:
        flattened.append(stack.pop())
        stack.extend(reversed(flattened[-1].findall(spec.nested)))
    return flattened


def _element_to_record(element: ElementTree.Element, spec: Elements) -> dict:
    # Arrow ignores dictionary keys that are not in the schema.
    record = element.attrib
    for prefix, name in spec.prefixed:
        values = [value for key, value in record.items() if key.endswith("}" + name)]
        record[f"{prefix}_{name}"] = values[0] if values else None
    for name, part in spec.parts.items():
        if matches := _find_elements(element, part):
            is_leaf = not (part.parts or part.prefixed)
            matches = [
                match.attrib if is_leaf else _element_to_record(match, part)
                for match in matches
            ]
        record[name] = matches
    return record


def _parse_document(content: bytes | pa.Buffer | None, root_spec: Elements) -> dict:
    # Input is UTF-8 regardless of the XML declaration. Build no tree if there is nothing to extract.
    parser = ElementTree.XMLParser(
        encoding="utf-8", target=None if root_spec.parts else object()
    )
    try:
        parser.feed(content or b"")
        root = parser.close()
    except ElementTree.ParseError as error:
        return {XML_ERROR: str(error)}
    wrapper = ElementTree.Element("document")
    wrapper.extend([root] if root_spec.parts else [])
    return _element_to_record(wrapper, root_spec)


def parse_xml(df: DataFrame, text_column: str, layout: Layout) -> DataFrame:
    """Replace ``text_column`` with the layout's columns, whose paths start at the root element.

    ``xml_error`` is null for well-formed XML. Otherwise it holds the parse error, and the layout's
    columns are null.
    """
    parsed_schema = layout_to_schema(layout).add(XML_ERROR, StringType())
    arrow_type = to_arrow_type(parsed_schema)
    passthrough_fields = [column for column in df.schema if column.name != text_column]
    root_spec = Elements(".", parts=layout)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, buffered_bytes, documents = 0, 0, []
            for end, text in enumerate(batch[text_column], 1):
                content = text.as_buffer()
                documents.append(_parse_document(content, root_spec))
                buffered_bytes += len(content or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    passthrough = batch[start:end].drop_columns([text_column])
                    yield pa.record_batch(
                        passthrough.columns + pa.array(documents, arrow_type).flatten(),
                        names=passthrough.schema.names + parsed_schema.names,
                    )
                    start, buffered_bytes, documents = end, 0, []

    limit_input_batches(df.sparkSession)
    return df.mapInArrow(
        parse_batches, StructType(passthrough_fields + parsed_schema.fields)
    )


def parse_first_well_formed(
    df: DataFrame, layout: Layout, reader_factory: Callable[[], Callable] | None = None
) -> DataFrame:
    """Like ``parse_xml``, but extract only the first well-formed document in each group.

    A group is a sequence of adjacent rows with the same ``rivals`` key. The extracted row is
    flagged ``is_current``; the others are only checked for well-formedness. The XML comes from
    ``file_text`` or, if ``reader_factory`` is given, from calling the reader it creates on the row.

    Each document's SHA-256 is stored in ``digest``. A row that already has a digest is known to be
    well-formed and is read only if it would be current. Rows with null ``rivals`` are never read.
    """
    parsed_schema = layout_to_schema(layout, f"{XML_ERROR} digest").add(
        "is_current", "boolean"
    )
    arrow_type = to_arrow_type(parsed_schema)
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in ("file_text", "digest")]
    )
    root_spec = Elements(".", parts=layout)
    empty_spec = Elements(".")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_text = reader_factory and reader_factory()
        resolved_group = None
        for batch in batches:
            start = 0
            buffered_bytes = 0
            documents = []
            texts = None if read_text else batch["file_text"]
            for index, row in enumerate(
                batch.select([*passthrough_schema.names, "digest"]).to_pylist()
            ):
                is_candidate = row["rivals"] not in (resolved_group, None)
                document = {"digest": row["digest"]}
                if is_candidate or (row["rivals"] and not row["digest"]):
                    content = (
                        (read_text(row) or "").encode()
                        if read_text
                        else texts[index].as_buffer()
                    )
                    document = _parse_document(
                        content, root_spec if is_candidate else empty_spec
                    )
                    document["digest"] = hashlib.sha256(content or b"").hexdigest()
                    buffered_bytes += len(content or b"")
                document["is_current"] = is_candidate and XML_ERROR not in document
                resolved_group = (
                    row["rivals"] if document["is_current"] else resolved_group
                )
                documents.append(document)
                if buffered_bytes >= _BATCH_BYTES or index + 1 == len(batch):
                    passthrough = batch[start : index + 1].select(
                        passthrough_schema.names
                    )
                    yield pa.record_batch(
                        passthrough.columns + pa.array(documents, arrow_type).flatten(),
                        names=passthrough_schema.names + parsed_schema.names,
                    )
                    start = index + 1
                    buffered_bytes = 0
                    documents = []

    limit_input_batches(df.sparkSession)
    return df.mapInArrow(
        parse_batches, StructType([*passthrough_schema, *parsed_schema])
    )
