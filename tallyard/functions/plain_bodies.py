"""Vectorized fast path for parsing an Arrow batch of simple XML data bodies.

Bodies are machine-generated, so most of a batch uses the same few tags. The tags in a sample are
used to build a regex that matches only well-formed bodies in which ``<``, ``>``, ``=`` and ``"``
appear solely as delimiters. Values can then be sliced out of those bodies by offset. All other
bodies fall back to the XML parser, so the sample affects performance but never the result.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Mapping
from xml.etree.ElementTree import Element

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Printable ASCII excluding the delimiters and "&", and an XML name with no namespace prefix.
SIMPLE_CHARS = r" !#-%'-;?-~"
SIMPLE_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_-]{0,49}")

# Limits on the size of the generated regex.
MAX_TAGS = 100
MAX_ATTRIBUTES = 30
MAX_DEPTH = 8


def is_simple_body(bodies: pa.Array, samples: Iterable[Element]) -> np.ndarray:
    """Return a mask of the bodies with a Data root that use only the samples' tags and nesting."""
    tag_tree, tag_count = {}, 0
    stack = [(tag_tree, root, MAX_DEPTH) for root in samples if root.tag == "Data"]
    while stack:
        siblings, element, remaining_depth = stack.pop()
        tag = (element.tag, *element.keys())
        if tag not in siblings:
            within_limits = (
                tag_count < MAX_TAGS and len(element.keys()) <= MAX_ATTRIBUTES
            )
            if not (within_limits and all(map(SIMPLE_NAME_PATTERN.fullmatch, tag))):
                continue
            siblings[tag] = {}
            tag_count += 1
        if remaining_depth:
            # Parameters must be leaf elements so that their text is contiguous.
            child_remaining_depth = (
                0 if element.tag == "Params" else remaining_depth - 1
            )
            stack.extend(
                (siblings[tag], child, child_remaining_depth) for child in element
            )
    if not tag_tree:
        return np.zeros(len(bodies), bool)
    root_pattern = "|".join(map(_build_element_pattern, tag_tree, tag_tree.values()))
    return _to_numpy_mask(
        pc.match_substring_regex(bodies, rf"\A(?:{root_pattern})\z").fill_null(False)
    )


def read_envelopes(
    bodies: pa.Array, result: pa.StructType, fields: Mapping[str, str]
) -> pa.Array:
    """Extract ``raw_id``, ``entity`` and the payloads from simple bodies.

    ``result`` is the output schema, and ``fields`` maps each entity to its payload field name.
    """
    tag_index = _TagIndex(bodies)
    sections, section_rows = tag_index.children(np.flatnonzero(tag_index.depth == 0))
    is_params = _to_numpy_mask(pc.equal(tag_index.names(sections), "Params"))

    parameters, parent_indices = tag_index.children(sections[is_params])
    senders, sender_rows = _first_per_parent(
        parameters, section_rows[is_params][parent_indices]
    )
    payloads, payload_rows = _first_per_parent(
        sections[~is_params], section_rows[~is_params]
    )
    entities = tag_index.names(payloads)

    sparse_columns = {
        "raw_id": (tag_index.texts(senders), sender_rows),
        "entity": (entities, payload_rows),
    }
    for entity, name in fields.items():
        is_entity = _to_numpy_mask(pc.equal(entities, entity))
        sparse_columns[name] = (
            tag_index.read(payloads[is_entity], result.field(name).type),
            payload_rows[is_entity],
        )
    columns = {field.name: pa.nulls(len(bodies), field.type) for field in result}
    columns |= {
        name: _scatter(*values_and_rows, len(bodies))
        for name, values_and_rows in sparse_columns.items()
    }
    return pa.StructArray.from_arrays(list(columns.values()), fields=list(result))


class _TagIndex:
    """Positional index of the tags in simple bodies. An element is identified by its start tag's index."""

    def __init__(self, bodies: pa.Array):
        self.text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(bodies)], bodies),
            pa.scalar(b"", bodies.type),
        )[0].as_buffer()
        chars = np.frombuffer(self.text, np.uint8)
        self.starts = np.flatnonzero(chars == ord("<"))
        self.ends = np.flatnonzero(chars == ord(">"))
        self.is_empty = chars[self.ends - 1] == ord("/")
        is_end_tag = chars[self.starts + 1] == ord("/")
        depth_delta = 1 - 2 * is_end_tag - self.is_empty
        self.depth = np.where(is_end_tag, -1, np.cumsum(depth_delta) - depth_delta)

    def children(self, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of same-depth elements, with each child's parent index in ``parents``."""
        if not len(parents):
            return parents, parents
        depth = self.depth[parents[0]]
        parent_level = np.flatnonzero(self.depth == depth)
        child_level = np.flatnonzero(self.depth == depth + 1)
        parent_lookup = np.full(len(parent_level), -1)
        parent_lookup[np.searchsorted(parent_level, parents)] = np.arange(len(parents))
        parent_indices = parent_lookup[np.searchsorted(parent_level, child_level) - 1]
        return child_level[parent_indices >= 0], parent_indices[parent_indices >= 0]

    def names(self, elements: np.ndarray) -> pa.Array:
        return pc.list_element(
            pc.split_pattern(self._inside(elements), " ", max_splits=1), 0
        )

    def texts(self, leaves: np.ndarray) -> pa.Array:
        starts = self.ends[leaves] + 1
        return self._cut(
            starts, np.where(self.is_empty[leaves], starts, self.starts[leaves + 1])
        )

    def read(self, elements: np.ndarray, schema: pa.StructType) -> pa.Array:
        """Read elements as structs: list fields come from child elements, others from attributes."""
        if not len(elements) or not schema.num_fields:
            return pa.array([{}] * len(elements), schema)
        token_lists = pc.split_pattern(self._inside(elements), '"')
        tokens = token_lists.flatten()
        token_parents = token_lists.value_parent_indices().to_numpy()
        columns = []
        for field in schema:
            if pa.types.is_list(field.type):
                children, parent_indices = self.children(elements)
                name_matches = _to_numpy_mask(
                    pc.equal(self.names(children), field.name)
                )
                offsets = np.searchsorted(
                    parent_indices[name_matches], np.arange(len(elements) + 1)
                )
                values = self.read(children[name_matches], field.type.value_type)
                columns.append(pa.ListArray.from_arrays(offsets, values, field.type))
            else:
                key_indices = np.flatnonzero(
                    _to_numpy_mask(pc.ends_with(tokens, f" {field.name}="))
                )
                values = tokens.take(key_indices + 1)
                columns.append(
                    _scatter(values, token_parents[key_indices], len(elements))
                )
        return pa.StructArray.from_arrays(columns, fields=list(schema))

    def _inside(self, elements: np.ndarray) -> pa.Array:
        return self._cut(
            self.starts[elements] + 1, self.ends[elements] - self.is_empty[elements]
        )

    def _cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Slice ascending ranges from the text by splitting at all offsets and taking every other segment."""
        offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int64)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), self.text
        )
        return segments.take(np.arange(1, len(segments), 2)).cast(pa.string())


def _build_element_pattern(tag: tuple[str, ...], children: Mapping) -> str:
    name, *attributes = tag
    start_tag = name + "".join(
        f' {attribute}="[{SIMPLE_CHARS}]*"' for attribute in attributes
    )
    content = "|".join(
        [
            rf"[\t\n{SIMPLE_CHARS}]",
            *map(_build_element_pattern, children, children.values()),
        ]
    )
    return f"<{start_tag}(?:/>|>(?:{content})*</{name}>)"


def _first_per_parent(
    elements: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = np.diff(parent_indices, prepend=-1) > 0
    return elements[is_first], parent_indices[is_first]


def _scatter(values: pa.Array, indices: np.ndarray, length: int) -> pa.Array:
    """Return an array of the given length with ``values`` at ``indices`` and nulls elsewhere."""
    take_indices = np.full(length, -1)
    take_indices[indices] = np.arange(len(values))
    return values.take(pa.array(take_indices, mask=take_indices < 0))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
