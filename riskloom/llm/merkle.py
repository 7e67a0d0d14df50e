"""Merkle trees over the paragraphs and sections of a text, using built-in column expressions.

Paragraphs are delimited by newlines. Sections use content-defined chunking: a section ends at an
empty paragraph or at one whose hash starts with certain digits, so inserting a paragraph changes
only its own section. Each paragraph also stores short hashes of its phrases, so the similarity
score can distinguish a lightly edited paragraph from a replaced one.

Null is treated as an empty string, which is one empty paragraph. Offsets are zero-based code point
positions with an exclusive end. All work is per row and takes O(n log n) time for n paragraphs, so
duplicate rows, extra columns and empty DataFrames need no special handling.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import bind, prefix_scan, split_runs

# A paragraph whose hash sorts below this value (one in eight) ends a section.
_SECTION_BOUNDARY = "2"

# A phrase is a sentence with its closing punctuation, or a 64-character chunk of a longer one. Java
# matches a Latin-1 character class with one lookup but any other class with a slow chain of calls,
# so full-width punctuation stays outside the character classes. Possessive quantifiers prevent a
# stack overflow on long runs of punctuation.
_FULLWIDTH_PUNCTUATION = "。！？"
_PHRASE = "(?:(?!。|！|？)[^.!?]){1,64}+(?:[.!?]|。|！|？)*+|(?:[.!?]|。|！|？)++"
_PHRASE_ASCII_PUNCTUATION = "[^.!?]{1,64}[.!?]*|[.!?]+"


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of ``root``, ``size`` and ``sections``.

    ``size`` counts characters excluding newlines. Sections and their ``paragraphs`` each have
    ``hash``, ``start`` and ``end``. Paragraphs also have ``phrases``, each with a ``hash`` and a
    ``size``. Barring SHA-256 collisions, two roots are equal if and only if the texts are equal.
    """

    def build_paragraphs(lines: Column) -> Column:
        next_starts = prefix_scan(
            F.transform(lines, lambda line: F.length(line) + 1), operator.add
        )
        return F.zip_with(lines, next_starts, build_paragraph)

    def build_paragraph(line: Column, next_start: Column) -> Column:
        return F.struct(
            _node_hash("paragraph", line).alias("hash"),
            (next_start - 1 - F.length(line)).alias("start"),
            (next_start - 1).alias("end"),
            F.transform(_split_phrases(line), build_phrase).alias("phrases"),
        )

    def build_phrase(content: Column) -> Column:
        return F.struct(
            F.xxhash64(content).alias("hash"), F.length(content).alias("size")
        )

    def is_section_end(leaf: Column, _: Column) -> Column:
        return (leaf["start"] == leaf["end"]) | (leaf["hash"] < _SECTION_BOUNDARY)

    def build_section(leaves: Column) -> Column:
        return F.struct(
            _node_hash("section", F.array_join(leaves["hash"], "")).alias("hash"),
            leaves[0]["start"].alias("start"),
            F.element_at(leaves, -1)["end"].alias("end"),
            leaves.alias("paragraphs"),
        )

    def build_document(sections: Column) -> Column:
        num_newlines = F.size(F.flatten(sections["paragraphs"])) - 1
        return F.struct(
            _node_hash("document", F.array_join(sections["hash"], "")).alias("root"),
            (F.element_at(sections, -1)["end"] - num_newlines)
            .cast("long")
            .alias("size"),
            sections.alias("sections"),
        )

    paragraphs = bind(F.split(F.coalesce(text, F.lit("")), "\n"), build_paragraphs)
    return bind(
        F.transform(split_runs(paragraphs, is_section_end), build_section),
        build_document,
    )


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return the paragraphs of ``tree`` missing from ``other``, in text order, with their offsets.

    Sections with matching hashes are skipped. A moved paragraph does not count as changed. If a
    paragraph occurs more often than in ``other``, its last occurrences count as changed.
    """
    changed = _unmatched_nodes(
        _paragraphs_in_changed_sections(tree, other),
        _paragraphs_in_changed_sections(other, tree),
    )
    return F.when(tree["root"] != other["root"], changed).otherwise(F.array())


def tree_similarity(tree: Column, other: Column) -> Column:
    """Compute the Dice similarity of two texts' phrases, weighted by character count.

    Only identical texts score 1. Sections with matching hashes count in full, without comparing
    their phrases.
    """
    phrases = F.flatten(_paragraphs_in_changed_sections(tree, other)["phrases"])
    other_phrases = F.flatten(_paragraphs_in_changed_sections(other, tree)["phrases"])
    overlap = F.aggregate(
        _unmatched_nodes(phrases, other_phrases)["size"], tree["size"], operator.sub
    )
    dice = 2 * overlap / (tree["size"] + other["size"] + 1)
    return F.when(tree["root"] == other["root"], 1.0).otherwise(dice)


def _split_phrases(line: Column) -> Column:
    """Split a paragraph into phrases that concatenate back to the original text."""
    has_fullwidth = reduce(
        operator.or_, (line.contains(char) for char in _FULLWIDTH_PUNCTUATION)
    )
    return F.when(
        has_fullwidth, F.regexp_extract_all(line, F.lit(_PHRASE), 0)
    ).otherwise(F.regexp_extract_all(line, F.lit(_PHRASE_ASCII_PUNCTUATION), 0))


def _node_hash(level: str, content: Column) -> Column:
    """Hash content prefixed with its tree level, so paragraphs cannot collide with sections."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _paragraphs_in_changed_sections(tree: Column, other: Column) -> Column:
    """Return the paragraphs of the sections in ``tree`` that have no match in ``other``."""
    return F.flatten(
        _unmatched_nodes(tree["sections"], other["sections"])["paragraphs"]
    )


def _unmatched_nodes(left: Column, right: Column) -> Column:
    """Return the multiset difference ``left - right``, comparing nodes by hash.

    Counting occurrences requires a sort, so it is done only when ``left`` has duplicate hashes.
    """

    def subtract(nodes: Column, other_hashes: Column) -> Column:
        hashes = nodes["hash"]
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(nodes)
        indices = F.when(
            has_duplicates, _surplus_indices(hashes, other_hashes)
        ).otherwise(_missing_indices(hashes, other_hashes))
        unmatched = F.transform(F.sort_array(indices), lambda i: nodes[i])
        return F.when(~F.arrays_overlap(hashes, other_hashes), nodes).otherwise(
            unmatched
        )

    return bind(
        left, lambda nodes: bind(right["hash"], lambda hashes: subtract(nodes, hashes))
    )


def _missing_indices(hashes: Column, other_hashes: Column) -> Column:
    """Return the indices of ``hashes`` absent from ``other_hashes``. ``hashes`` must be unique."""
    index_by_hash = F.map_from_arrays(hashes, F.transform(hashes, lambda _, i: i))
    lookup = F.map_from_arrays(
        F.array_distinct(other_hashes), F.array_distinct(other_hashes)
    )
    missing = F.map_zip_with(
        index_by_hash, lookup, lambda _, i, match: F.when(match.isNull(), i)
    )
    return F.array_compact(F.map_values(missing))


def _surplus_indices(hashes: Column, other_hashes: Column) -> Column:
    """Return the indices of each hash's last occurrences beyond its count in ``other_hashes``."""

    def tag_entries(values: Column, is_left: bool) -> Column:
        side = F.lit(is_left).alias("is_mine")
        return F.transform(
            values, lambda value, i: F.struct(value.alias("hash"), side, i.alias("at"))
        )

    def get_surplus(group: Column) -> Column:
        skip_count = 2 * F.size(F.filter(group, lambda entry: ~entry["is_mine"]))
        return F.slice(group["at"], skip_count + 1, F.size(group))

    sorted_entries = F.sort_array(
        F.concat(tag_entries(other_hashes, False), tag_entries(hashes, True))
    )
    groups = split_runs(
        sorted_entries, lambda entry, next_entry: entry["hash"] != next_entry["hash"]
    )
    return F.flatten(F.transform(groups, get_surplus))
