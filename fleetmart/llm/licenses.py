"""Detect license notices with an exact set-similarity join between text blocks and templates.

The join uses prefix filtering, with tokens ordered by ascending document frequency across the corpus. A block
that contains enough of a template must share a token with a short prefix of it, so only rare tokens are used
as join keys. See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns, text
from fleetmart.llm.corpus import (
    DOC_KEY,
    DOC_KEY_HASH,
    TEXT,
    join_on_doc_key,
    select_with_doc_key,
)
from fleetmart.operators.sieve import Sieve
from fleetmart.sources.locations import materialize

# Tokenize by splitting on non-alphanumeric ASCII characters. Only A-Z are lowercased.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_FOLDED_FROM = ascii_uppercase + _SEPARATORS
_FOLDED_TO = ascii_lowercase + " " * len(_SEPARATORS)
_WORDS = f"array_remove(split(translate({TEXT}, {text(_FOLDED_FROM)}, {text(_FOLDED_TO)}), ' '), '')"


@dataclass(frozen=True)
class Template:
    """License wording that assigns `label` to any block containing at least `threshold` of its distinct words.

    A `verbatim` template also requires its words to appear consecutively and in order.
    """

    label: str
    wording: str
    threshold: float = 0.8
    verbatim: bool = False

    @property
    def words(self) -> list[str]:
        """The wording, tokenized the same way as documents."""
        return re.findall(
            "[^ ]+", self.wording.translate(str.maketrans(_FOLDED_FROM, _FOLDED_TO))
        )

    @property
    def needed(self) -> int:
        """The minimum number of distinct template words a block must contain to match."""
        size = len(set(self.words))
        return next(
            (count for count in range(1, size) if count / size >= self.threshold), size
        )


def phrase(label: str, wording: str) -> Template:
    """Create a template that matches only an exact phrase, such as a license name."""
    return Template(label, wording, threshold=1.0, verbatim=True)


LICENSE_NAMES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
)

# Extends LICENSE_NAMES with more names and the opening sentences of common notices.
TEMPLATES = (
    *LICENSE_NAMES,
    phrase("agpl", "gnu affero general public license"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("cc-by-nc", "cc by nc"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("proprietary", "all rights reserved"),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, stride: int = 32
) -> DataFrame:
    """Return `doc_id`, `n_words` and the sorted license `matches` (`start`, `label`, `wording`, `containment`).

    Blocks start every `stride` words and are `2 * stride` words long, so any passage of `stride` words fits in
    one block, regardless of line breaks. Raises `ValueError` if `templates` is empty or a template has no words
    or more than `stride` words. `start` is a zero-based word offset. Verbatim templates report the start of each
    occurrence once; other templates report the start of each block that meets the threshold. Ties in token
    frequency are broken lexicographically, which does not affect results.

    Each row is evaluated on its own full text, even if its ID is null or duplicated. Null or empty text has no
    words and no matches, other columns are ignored, and empty input produces empty output.
    """
    if not templates or not all(
        0 < len(template.words) <= stride for template in templates
    ):
        raise ValueError(f"give templates of 1 to {stride} words")
    vocabulary = sorted({word for template in templates for word in template.words})
    summaries = select_with_doc_key(docs, words=_WORDS).select(
        *DOC_KEY,
        *aliased_columns(
            n_words="bigint(size(words))",
            tokens=f"array_intersect(words, {_array(vocabulary)})",
        ),
    )
    summaries = materialize(summaries, "vocabulary")
    # Safe to collect: at most one row per word in the template vocabulary.
    doc_frequencies = dict(
        summaries.selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(vocabulary, key=lambda token: doc_frequencies.get(token, 0))
    probe_tokens = sorted(
        {
            token
            for template in templates
            for token in _prefix_tokens(template, token_order)
        }
    )

    prefilter = Sieve(
        summaries.filter(f"arrays_overlap(tokens, {_array(probe_tokens)})"),
        DOC_KEY_HASH,
    )
    blocks = _split_into_blocks(
        prefilter.suspects(select_with_doc_key(docs, text="text")), stride
    )
    candidate_blocks = blocks.filter(
        f"exists(block, word -> word IN ({', '.join(map(text, probe_tokens))}))"
    )
    blocks_with_tokens = candidate_blocks.select(
        "*", *aliased_columns(tokens=f"array_intersect({_array(token_order)}, block)")
    )
    block_matches = _containment_join(
        blocks_with_tokens, _prefix_index(docs.sparkSession, templates, token_order)
    )

    phrase_offsets = f"filter(sequence(0, {stride - 1}), place -> slice(block, place + 1, size(phrase)) = phrase)"
    matches_with_offset = block_matches.selectExpr(
        "*", f"explode(if(verbatim, {phrase_offsets}, array(0))) AS place"
    )
    match_struct = (
        "struct(bigint(block_start + place) AS start, label, wording, containment)"
    )
    matches_by_doc = matches_with_offset.groupBy(*DOC_KEY).agg(
        *aliased_columns(matches=f"sort_array(collect_set({match_struct}))")
    )
    return join_on_doc_key(summaries, matches_by_doc).select(
        "doc_id", "n_words", *aliased_columns(matches="coalesce(matches, array())")
    )


def _split_into_blocks(texts: DataFrame, stride: int) -> DataFrame:
    """Split texts into overlapping blocks, slicing before exploding to avoid copying the full text to each row."""
    block = f"named_struct('block_start', start, 'block', slice(words, start + 1, {2 * stride}))"
    blocks = f"inline(transform(sequence(0, size(words), {stride}), start -> {block}))"
    return texts.select(*DOC_KEY, *aliased_columns(words=_WORDS)).selectExpr(
        *DOC_KEY, blocks
    )


def _containment_join(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Return each (block, template) pair that meets the containment threshold once. `tokens` must be rarest first."""
    candidates = blocks.selectExpr(
        "*", "posexplode_outer(tokens) AS (rank, token)"
    ).join(F.broadcast(index), "token")
    length_filter = "size(tokens) >= needed"
    positional_filter = (
        "least(size(tokens) - rank, size(template) - template_rank) >= needed"
    )
    is_first_shared_token = (
        "NOT arrays_overlap(slice(tokens, 1, rank), slice(template, 1, template_rank))"
    )
    filtered = candidates.filter(
        f"{length_filter} AND {positional_filter} AND {is_first_shared_token}"
    )
    with_overlap = filtered.select(
        "*", *aliased_columns(overlap="size(array_intersect(tokens, template))")
    )
    return with_overlap.filter("overlap >= needed").select(
        "*", *aliased_columns(containment="overlap / size(template)")
    )


def _prefix_index(
    spark: SparkSession, templates: Sequence[Template], token_order: Sequence[str]
) -> DataFrame:
    """Build an inverted index with one row per prefix `token` of each template. Its size depends only on templates."""
    rows = ", ".join(
        f"({text(template.label)}, {text(template.wording)}, {template.verbatim}, {_array(template.words)}, "
        f"{_array(_order_tokens_by_rarity(template, token_order))}, {_array(_prefix_tokens(template, token_order))}, {template.needed})"
        for template in templates
    )
    templates_df = spark.sql(f"VALUES {rows}").toDF(
        "label", "wording", "verbatim", "phrase", "template", "prefix", "needed"
    )
    return templates_df.selectExpr(
        "*", "posexplode(prefix) AS (template_rank, token)"
    ).drop("prefix")


def _order_tokens_by_rarity(
    template: Template, token_order: Sequence[str]
) -> list[str]:
    words = set(template.words)
    return [token for token in token_order if token in words]


def _prefix_tokens(template: Template, token_order: Sequence[str]) -> list[str]:
    """Return just enough of the template's rarest tokens that any matching block must contain at least one."""
    tokens = _order_tokens_by_rarity(template, token_order)
    return tokens[: len(tokens) - template.needed + 1]


def _array(words: Sequence[str]) -> str:
    return f"array({', '.join(map(text, words))})"
