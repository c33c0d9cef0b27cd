"""Reading XML message bodies.

This is the only per-row Python for messages. Spark's ``xpath_*`` functions fail the job on a
broken body and parse it again for every path, and ``from_xml`` accepts trailing junk. Here expat
parses each body once, in Arrow batches, and hands back plain text; every rule about that text is
a Spark expression elsewhere. Elements go by local name, and a DOCTYPE is refused before anything
that it declares can be expanded. Envelopes of plainly written bodies need no call per body; see
:mod:`~tallyard.functions.plain_bodies`.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tallyard.functions.plain_bodies import is_simple_body, read_envelopes

# The functions below travel with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How nearly every data body begins: plain parameters, then the payload. Such a body is still
# checked to its end, but its sender and entity can be taken from here without building a tree.
SIMPLE_BODY_PREFIX = re.compile(
    rb"<Data><Params><\w+>(\w*)</\w+>(?:<\w+>[^<]*</\w+>)*</Params><(?!Params)(\w+)[ />]"
)

# Results become Arrow data this many at a time, which keeps few Python objects alive.
CHUNK_ROWS = 256

# This many bodies of each Arrow batch, unless they are long, show which tags are usual in it.
MAX_SAMPLE_BODIES = 100
MAX_SAMPLE_BYTES = 1 << 16


def shape(*attributes: str, **children: StructType) -> StructType:
    """Declare what to read from an element: attributes as text, child elements as arrays.

    For example ``shape(Item=shape("sku", "qty"))`` reads two attributes of every Item child.
    """
    return StructType(
        [StructField(name, StringType()) for name in attributes]
        + [StructField(name, ArrayType(child)) for name, child in children.items()]
    )


def with_parsed_column(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add a column made by one of the functions below, so that later steps can filter on it.

    With ``withColumn`` Catalyst would copy the parse into each such filter; a generator stops that.
    """
    return rows.withColumn(name, explode(array(parsed)))


def xml_problem(body: Column) -> Column:
    """Why a body is not one well-formed XML document; null if it is."""
    return _apply_body_parser(body, _parse, StringType(), "xml_problem")


def read_envelope(body: Column, payloads: Mapping[str, StructType]) -> Column:
    """A struct of the texts that decide what happens to a message.

    ``problem`` is filled for a broken body, ``raw_id`` and ``entity`` under a Data root, and
    ``raw_code`` and ``description`` under an Error root. For the n-th entity in ``payloads``,
    ``payload_n`` holds the message's first payload in that shape, if it has that name.
    """
    result = shape("problem", "raw_id", "entity", "raw_code", "description")
    readers = {}
    for number, (entity, wanted) in enumerate(payloads.items()):
        result.add(f"payload_{number}", wanted)
        readers[entity] = (f"payload_{number}", _make_shape_reader(wanted))

    def read(text: bytes | None) -> dict:
        plain = text and SIMPLE_BODY_PREFIX.match(text)
        if plain and plain[2].decode() not in readers:
            problem = _parse(text)
            return (
                {"problem": problem}
                if problem
                else {"raw_id": plain[1], "entity": plain[2]}
            )
        root, problem = _parse_tree(text)
        if problem:
            return {"problem": problem}
        root_name = _local_name(root.tag)
        if root_name == "Data":
            return _extract_data_fields(root, readers)
        return _extract_error_fields(root) if root_name == "Error" else {}

    fields = {entity: field for entity, (field, _) in readers.items()}
    return _apply_body_parser(
        body, read, result, "read_envelope", partial(read_envelopes, fields=fields)
    )


def list_payloads(body: Column) -> Column:
    """The ``name`` and ``child_count`` of every payload under a Data root, in document order."""

    def read(text: bytes | None) -> list:
        root, problem = _parse_tree(text)
        if problem or _local_name(root.tag) != "Data":
            return []
        return [
            (name, len(child))
            for child in root
            if (name := _local_name(child.tag)) != "Params"
        ]

    entry = shape("name").add("child_count", IntegerType())
    return _apply_body_parser(body, read, ArrayType(entry), "list_payloads")


def list_nodes(body: Column) -> Column:
    """Each distinct ``node_path`` in a body, with one of ``values`` (null for elements) per use."""

    def read(text: bytes | None) -> list:
        root, problem = _parse_tree(text)
        values = defaultdict(list)
        waiting = [] if problem else [("", root)]
        while waiting:
            parent_path, element = waiting.pop()
            path = f"{parent_path}/{_local_name(element.tag)}"
            values[path].append(None)
            for name, value in element.items():
                if name != "xmlns" and not name.startswith("xmlns:"):
                    values[f"{path}/@{_local_name(name)}"].append(value)
            waiting.extend([(path, child) for child in element])
        return list(values.items())

    entry = shape("node_path").add("values", ArrayType(StringType()))
    return _apply_body_parser(body, read, ArrayType(entry), "list_nodes")


def _apply_body_parser(
    body: Column,
    read: Callable,
    result: DataType,
    name: str,
    read_plain: Callable | None = None,
) -> Column:
    """Apply ``read`` to each body as bytes, so that even invalid UTF-8 cannot fail the task.

    ``read_plain``, if given, gets the same results for all plain bodies of a batch at once.
    """
    arrow_type = to_arrow_type(result)

    def read_singly(bodies: pa.Array) -> pa.Array:
        texts = bodies.to_numpy(zero_copy_only=False)
        chunks = (
            texts[start : start + CHUNK_ROWS]
            for start in range(0, len(texts), CHUNK_ROWS)
        )
        results = [pa.array(list(map(read, chunk)), arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    def read_batch(bodies: pa.Array) -> pa.Array:
        if (
            read_plain is None
            or not (plain := is_simple_body(bodies, _parse_sample_bodies(bodies))).any()
        ):
            return read_singly(bodies)
        results = [
            read_plain(bodies.filter(plain), arrow_type),
            read_singly(bodies.filter(~plain)),
        ]
        places = np.where(plain, plain.cumsum(), plain.sum() + (~plain).cumsum()) - 1
        return pa.concat_arrays(results).take(places)

    read_batch.__name__ = name
    return arrow_udf(read_batch, result)(body.cast("binary"))


def _parse_sample_bodies(bodies: pa.Array) -> list[Element]:
    texts = (
        bodies[at].as_py()
        for at in range(0, len(bodies), len(bodies) // MAX_SAMPLE_BODIES + 1)
    )
    trees = (
        _parse_tree(text) for text in texts if text and len(text) <= MAX_SAMPLE_BYTES
    )
    return [root for root, problem in trees if not problem]


def _parse(text: bytes | None, builder: TreeBuilder | None = None) -> str | None:
    """Parse a whole body, feeding ``builder`` if given, and return its problem if it has one."""
    if not text:
        return "the body is empty"
    if b"\0" in text:
        # Left to itself, expat takes zero bytes as a sign of UTF-16.
        return "the body holds a NUL character"
    parser = expat.ParserCreate("UTF-8")
    parser.StartDoctypeDeclHandler = _refuse_doctype
    parser.XmlDeclHandler = _check_version
    if builder is not None:
        parser.StartElementHandler = builder.start
        parser.EndElementHandler = builder.end
        parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text, True)
    except expat.ExpatError as error:
        return str(error)
    return None


def _refuse_doctype(*_declaration: object) -> None:
    raise expat.ExpatError("a DOCTYPE is not allowed")


def _check_version(version: str, *_rest: object) -> None:
    if not re.fullmatch(r"1\.[0-9]+", version):
        raise expat.ExpatError(f"'{version}' is no version of XML 1")


def _parse_tree(text: bytes | None) -> tuple[Element | None, str | None]:
    builder = TreeBuilder()
    problem = _parse(text, builder)
    return (None, problem) if problem else (builder.close(), None)


def _local_name(name: str) -> str:
    return name.rpartition(":")[2] if ":" in name else name


def _extract_data_fields(
    root: Element, readers: Mapping[str, tuple[str, Callable]]
) -> dict:
    fields = {}
    for child in root:
        name = _local_name(child.tag)
        if name == "Params":
            if len(child) and "raw_id" not in fields:
                fields["raw_id"] = "".join(child[0].itertext())
        elif "entity" not in fields:
            fields["entity"] = name
            if name in readers:
                field, read = readers[name]
                fields[field] = read(child)
    return fields


def _extract_error_fields(root: Element) -> dict:
    texts = {}
    for child in root:
        texts.setdefault(_local_name(child.tag), "".join(child.itertext()))
    return {"raw_code": texts.get("Code"), "description": texts.get("Description")}


def _make_shape_reader(wanted: StructType) -> Callable[[Element], dict]:
    children = [
        (field.name, _make_shape_reader(field.dataType.elementType))
        for field in wanted
        if isinstance(field.dataType, ArrayType)
    ]

    def read(element: Element) -> dict:
        record = element.attrib
        for name, read_child in children:
            record[name] = [
                read_child(child) for child in element if _local_name(child.tag) == name
            ]
        return record

    return read
