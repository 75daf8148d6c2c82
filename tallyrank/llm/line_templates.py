"""Remove boilerplate lines, including those that differ only in a date, name or number.

Lines are grouped in a fixed-depth parse tree, first by token count and then by leading tokens
(He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree", 2017). Within each
*leaf*, a token's *support* is its frequency at that position. A line's *template* retains its
high-support tokens and replaces the rest with wildcards. Frequency counts replace Drain's
line-by-line merging, so results are independent of document order. A line whose own template is
rare can still match a frequent template in the same leaf if enough tokens are equal.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    forall,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tallyrank.llm.columns import (
    SHINGLE_WORDS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    digest,
    indices,
    let,
    sanitize_text,
    window_hashes,
    word_count,
    words,
)
from tallyrank.llm.staging import (
    join_lookup_with_counts,
    unpack_row,
    pack_row,
    workspace,
)
from tallyrank.operators.skew import join_lookup
from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import Sized, materialize, materialize_with_size

WILDCARD = "<*>"

# Tokens treated as variable regardless of support: those with a digit, URLs and email addresses.
_VARIABLE = r"[0-9]|://|.@."
# A token is variable if the line's constant part has more than this multiple of its support.
_SUPPORT_GAP = 2
# Maximum number of 64-bit words in the Bloom filter of frequent leaves; caps the broadcast size.
_SIEVE_WORDS = 2**21
# Leaves with more tokens than this are aggregated across tasks. Does not affect the result.
_LEAF_TOKENS = 20_000


@dataclass(frozen=True)
class ParseTreeConfig:
    """Settings for template extraction.

    The tree branches on the first ``leading_tokens`` tokens of a line. A template retains at least
    ``min_constant_percent`` of a line's tokens, and at least ``min_constants`` (or all, for shorter
    lines), because a few common words can match by chance. A template is frequent if it occurs in
    ``min_documents`` distinct texts. Passages (lines longer than ``max_short_tokens``) do not
    repeat by chance, so they only need ``min_passage_documents``.
    """

    leading_tokens: int = 2
    min_constant_percent: int = 60
    min_constants: int = 4
    min_documents: int = 5
    max_short_tokens: int = 50
    min_passage_documents: int = 2

    def texts_needed(self) -> Column:
        """Return the distinct text count at which a template of ``size`` tokens is frequent."""
        passage_threshold = min(self.min_documents, self.min_passage_documents)
        is_passage = col("size") > self.max_short_tokens
        return when(is_passage, passage_threshold).otherwise(self.min_documents)

    def tokens_needed(self) -> Column:
        """Return how many tokens a line of ``size`` tokens must share with its template."""
        min_by_percent = f"(size * {self.min_constant_percent} + 99) DIV 100"
        return expr(
            f"int(greatest({min_by_percent}, least(size, {self.min_constants})))"
        )


@dataclass(frozen=True)
class Boilerplate:
    """The frequent templates of a corpus and the matching lines in each text.

    ``templates`` holds each human-readable ``template`` and its text count, ``n_texts``.
    """

    templates: DataFrame
    lines: Sized

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove the boilerplate lines and add or replace the ``n_dropped_lines`` column.

        Other lines, other columns and null texts are unchanged.
        """
        text = col("row.text")
        dropped = col("dropped")
        keyed = docs.select(pack_row(), digest(col("text")).alias("text_key"))
        return unpack_row(
            join_lookup(keyed, self.lines, ["text_key"], "left"),
            text=_remove_lines(text, dropped),
            n_dropped_lines=zeroifnull(array_size(dropped)).cast("bigint"),
        )


def find_boilerplate(
    docs: DataFrame,
    config: ParseTreeConfig = ParseTreeConfig(),
    keep_first: bool = False,
    near_copy_percent: int | None = None,
) -> Boilerplate:
    """Find the lines whose template is frequent across documents.

    With ``keep_first``, each template is retained in the text with the smallest ``doc_id`` (nulls
    last, ties broken by content), so one copy of a widely duplicated article remains. If
    ``near_copy_percent`` is also set, its passages are retained in texts whose output is at least
    that similar to it, so ``drop_near_duplicates`` can still detect and drop those documents.

    Identical texts count once and are treated the same, so exact duplicates and duplicate rows do
    not create boilerplate. Neither does repetition within a text. Lines with no words are always
    retained. Null and empty texts have no lines. Empty input yields no templates.
    """
    if near_copy_percent is not None and not keep_first:
        raise ValueError("near_copy_percent needs keep_first")
    with workspace(docs.sparkSession) as persist_result:
        lines = _get_candidate_lines(docs, config)
        forms = materialize(
            lines.groupBy("form_id", "leaf", "size", "form").agg(
                expr("count(DISTINCT text_key) n_texts")
            )
        )
        form_templates = materialize_with_size(_extract_templates(forms, config))
        frequent_counts = materialize_with_size(
            _count_texts_per_template(join_lookup(lines, form_templates, ["form_id"]))
            .filter(col("n_texts") >= config.texts_needed())
            .select("template_id", "leaf", "size", "n_texts")
        )
        matched_forms = materialize(
            join_lookup(form_templates.frame, frequent_counts, ["template_id"])
        )
        frequent_templates = persist_result(matched_forms.drop("form_id").distinct())
        unmatched_forms = forms.join(
            matched_forms.select("form_id"), "form_id", "left_anti"
        )
        assignments = materialize_with_size(
            matched_forms.select("form_id", "template_id").union(
                _match_template_variants(unmatched_forms, frequent_templates, config)
            )
        )
        matched_lines = materialize(
            join_lookup(lines.drop("form"), assignments, ["form_id"])
        )
        template_stats = persist_result(
            _count_texts_per_template(matched_lines).drop("leaf", "size")
        )
        lines_to_drop = join_lookup(matched_lines, template_stats, ["template_id"])
        if keep_first:
            lines_to_drop = lines_to_drop.filter("text_key != first_text")
        dropped_by_text = lines_to_drop.groupBy("text_key").agg(
            expr("collect_set(line_no) AS dropped")
        )
        if near_copy_percent is not None:
            passages = lines_to_drop.filter(f"size > {config.max_short_tokens}")
            dropped_by_text = _preserve_near_duplicate_passages(
                docs, dropped_by_text, passages, near_copy_percent
            )
        templates = template_stats.frame.join(
            frequent_templates.frame.drop("n_texts"), "template_id"
        )
        return Boilerplate(
            templates.select("template", "n_texts"), persist_result(dropped_by_text)
        )


def _remove_lines(text: Column, dropped: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(indices(size(lines)), dropped), lambda i: lines[i]
        )

    stripped = concat_ws("\n", let(split(sanitize_text(text), "\n"), filter_lines))
    return when(dropped.isNull(), text).otherwise(stripped)


def _count_texts_per_template(matched_lines: DataFrame) -> DataFrame:
    """Compute ``n_texts`` and ``first_text`` for each template with matching lines."""
    group_keys = ["template_id", "leaf", "size"]
    return (
        matched_lines.groupBy(*group_keys, "text_key")
        .agg(expr("min(doc_id) AS doc_id"))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS n_texts"),
            expr(
                "min(struct(doc_id IS NULL, doc_id, text_key)).text_key AS first_text"
            ),
        )
    )


def _get_candidate_lines(docs: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Return the lines in leaves large enough to hold a frequent template, with their ``form``.

    A form is a line's tokens with those matching ``_VARIABLE`` masked, unless all of them match.
    Lines are selected with a Bloom filter to avoid shuffling their text. False positives, which are
    rare until the filter saturates, fail the later support check and do not affect the result.
    """
    prefix = regexp_extract(
        "line",
        f"(?:{WORD_PATTERN}{WHITESPACE_PATTERN}*){{1,{config.leading_tokens}}}",
        0,
    )
    leaf = xxhash64("size", _mask_variable_tokens(words(prefix)))
    lines = (
        docs.select("doc_id", "text", digest(col("text")).alias("text_key"))
        .select(
            "*", posexplode(split(sanitize_text("text"), "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        # Wrap in generators so that predicate pushdown cannot re-evaluate these expressions.
        .withColumn("size", explode(array(word_count("line").cast("int"))))
        .withColumn("leaf", explode(array(leaf)))
        .drop("text")
    )

    def build_form(tokens: Column) -> Column:
        all_variable = forall(tokens, lambda token: token.rlike(_VARIABLE))
        skip_masking = ~col("line").rlike(_VARIABLE) | all_variable
        return concat_ws(
            " ", when(skip_masking, tokens).otherwise(_mask_variable_tokens(tokens))
        )

    bitmask = " | ".join(
        f"shiftleft(1L, int(leaf >> {shift}) & 63)" for shift in (40, 46, 52, 58)
    )
    bloom_exprs = [f"pmod(leaf, {_SIEVE_WORDS}) AS word", f"{bitmask} AS bits"]
    frequent_leaves = (
        lines.groupBy("leaf", "size")
        .count()
        .filter(col("count") >= config.texts_needed())
    )
    bloom_filter = materialize(
        frequent_leaves.selectExpr(*bloom_exprs)
        .groupBy("word")
        .agg(expr("bit_or(bits) busy"))
    )
    return materialize(
        lines.selectExpr("*", *bloom_exprs)
        .join(broadcast(bloom_filter), "word")
        .filter("bits & busy = bits")
        .withColumn("form", let(words("line"), build_form))
        .select("doc_id", "text_key", "line_no", "leaf", "size", "form")
        .withColumn("form_id", xxhash64("form"))
    )


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda t: when(t.rlike(_VARIABLE), WILDCARD).otherwise(t))


def _find_frequent_tokens(forms: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Collect each form's tokens that meet the minimum support at their position as ``supported``.

    Small leaves are tokenized in the task that counts them, which avoids shuffling their tokens.
    """

    def explode_tokens(df: DataFrame) -> DataFrame:
        tokens = df.selectExpr("*", "posexplode(split(form, ' ')) AS (position, token)")
        return tokens.selectExpr("*", "xxhash64(leaf, position, token) AS cell")

    has_min_support = col("support") >= config.texts_needed()
    leaf_sizes = forms.groupBy("leaf").agg(expr("sum(size) AS n_tokens"))
    large_leaves = materialize_with_size(
        leaf_sizes.filter(f"n_tokens > {_LEAF_TOKENS}").select("leaf")
    )
    small_leaf_forms = join_lookup(forms, large_leaves, ["leaf"], "left_anti")
    small_leaf_tokens = (
        explode_tokens(
            small_leaf_forms.repartition(
                get_shuffle_partitions(forms.sparkSession), "leaf"
            )
        )
        .withColumn(
            "support", F.sum("n_texts").over(Window.partitionBy("cell", "leaf"))
        )
        .filter(has_min_support)
    )
    large_leaf_tokens = explode_tokens(
        join_lookup(forms, large_leaves, ["leaf"], "left_semi")
    )
    support_counts = materialize_with_size(
        large_leaf_tokens.groupBy("cell", "size")
        .agg(expr("sum(n_texts) AS support"), expr("count(*) AS n_rows"))
        .filter(has_min_support)
        .drop("size")
    )
    supported_agg = expr("collect_list(struct(position, token, support)) AS supported")
    small_leaf_result, large_leaf_result = (
        df.groupBy("form_id", "leaf", "size").agg(supported_agg)
        for df in (
            small_leaf_tokens,
            join_lookup_with_counts(large_leaf_tokens, support_counts, ["cell"]),
        )
    )
    return small_leaf_result.union(large_leaf_result)


def _extract_templates(forms: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Build the ``template`` for each form that has enough frequent tokens."""
    # The support of a line's constant part is the lowest support among its top `needed` tokens.
    constant_support = "sort_array(supported.support, false)[needed - 1]"
    constants = f"filter(supported, t -> {_SUPPORT_GAP} * t.support >= level)"
    wildcards = f"""transform(array_except(sequence(0, size - 1), constants.position),
                              position -> struct(position, '{WILDCARD}' token, 0L support))"""
    return (
        _find_frequent_tokens(forms, config)
        .withColumn("needed", config.tokens_needed())
        .filter("size(supported) >= needed")
        .selectExpr(
            "*",
            f"transform(array({constant_support}), level -> {constants})[0] AS constants",
        )
        .selectExpr(
            "*",
            f"concat_ws(' ', sort_array(constants || {wildcards}).token) AS template",
        )
        .selectExpr("form_id", "template", "xxhash64(template) AS template_id")
    )


def _match_template_variants(
    forms: DataFrame, templates: Sized, config: ParseTreeConfig
) -> DataFrame:
    """Match each form to the most frequent template in its leaf that shares enough tokens, if any.

    With up to k mismatches allowed, positions are assigned round-robin to k + 1 blocks, so any
    matching template shares a whole block with the form. A form is compared with all of its
    candidates only if the most frequent candidate does not match.
    """
    n_blocks = col("size") - config.tokens_needed() + 1

    def explode_blocking_keys(col_name: str) -> Column:
        def hash_block(tokens: Column, start: Column) -> Column:
            positions = sequence(start, col("size") - 1, n_blocks)
            return xxhash64("leaf", start, transform(positions, lambda i: tokens[i]))

        def hash_all_blocks(tokens: Column) -> Column:
            return transform(indices(n_blocks), lambda start: hash_block(tokens, start))

        return explode(let(split(col_name, " "), hash_all_blocks)).alias("block")

    leaves = templates.bounding(templates.frame.select("leaf").distinct())
    forms = materialize(join_lookup(forms, leaves, ["leaf"], "left_semi"))
    probes = forms.select("form_id", explode_blocking_keys("form"))
    ranked = templates.frame.selectExpr("*", "struct(n_texts, template_id) AS choice")
    block_index = materialize_with_size(
        ranked.select("choice", explode_blocking_keys("template"))
    )
    template_lookup = templates.bounding(
        templates.frame.select("template_id", "template")
    )
    best_choice = expr("max(choice) AS choice")
    token_matches = (
        "zip_with(split(form, ' '), split(template, ' '), (own, other) -> own = other)"
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        pairs = candidates.selectExpr("*", "choice.template_id")
        joined = join_lookup(
            pairs.join(forms.hint("merge"), "form_id"), template_lookup, ["template_id"]
        )
        is_match = (
            expr(f"size(array_remove({token_matches}, false))")
            >= config.tokens_needed()
        )
        return joined.filter(is_match).select("form_id", "choice")

    top_per_block = block_index.bounding(
        block_index.frame.groupBy("block").agg(best_choice)
    )
    top_candidates = materialize(
        join_lookup(probes, top_per_block, ["block"])
        .groupBy("form_id")
        .agg(best_choice)
    )
    matched = materialize(verify_candidates(top_candidates))
    unmatched = top_candidates.join(matched, "form_id", "left_anti")
    fallback_probes = forms.join(unmatched, "form_id", "left_semi").select(
        "form_id", explode_blocking_keys("form")
    )
    candidates = (
        join_lookup(fallback_probes, block_index, ["block"])
        .select("form_id", "choice")
        .distinct()
    )
    all_matches = matched.union(
        verify_candidates(candidates).groupBy("form_id").agg(best_choice)
    )
    return all_matches.select("form_id", "choice.template_id")


def _preserve_near_duplicate_passages(
    docs: DataFrame, dropped_by_text: DataFrame, passages: DataFrame, min_percent: int
) -> DataFrame:
    """Exclude the passages a near duplicate shares with its original from its ``dropped`` lines.

    A text's original is the text that retains the largest share of its passages. Similarity is
    computed on the would-be output of both, so a passage is only retained in a text that is still
    a near duplicate after stripping.
    """
    dropped_lines = materialize_with_size(dropped_by_text)
    sources = materialize_with_size(
        passages.groupBy("text_key", "first_text")
        .agg(expr("collect_set(struct(line_no, size)) AS shared"))
        .withColumn(
            "n_tokens", expr("aggregate(shared.size, 0L, (total, n) -> total + n)")
        )
        .groupBy("text_key")
        .agg(expr("max(struct(n_tokens, first_text, shared)) AS source"))
        .selectExpr("text_key", "source.first_text", "source.shared.line_no AS shared")
    )
    keyed = docs.select("text", digest(col("text")).alias("text_key"))
    candidate_keys = sources.frame.selectExpr(
        "explode(array(text_key, first_text)) AS text_key"
    ).distinct()
    candidate_texts = join_lookup(
        keyed, sources.bounding(candidate_keys), ["text_key"], "left_semi"
    )
    texts = join_lookup(
        materialize(candidate_texts.distinct()), dropped_lines, ["text_key"], "left"
    )

    def compute_shingles(dropped: Column) -> Column:
        text = sanitize_text(_remove_lines(col("text"), dropped))
        lowercased = translate(text, ascii_uppercase, ascii_lowercase)
        return array_distinct(window_hashes(words(lowercased), SHINGLE_WORDS))

    unshared_lines = array_except("dropped", "shared")
    original_shingles = compute_shingles(col("dropped")).alias("original")
    original_keys = sources.frame.selectExpr("first_text AS text_key").distinct()
    originals = materialize_with_size(
        texts.join(original_keys, "text_key").select(
            col("text_key").alias("first_text"), original_shingles
        )
    )
    copies = join_lookup(texts, sources, ["text_key"])

    def meets_jaccard_threshold(shingles: Column) -> Column:
        intersection_size = size(array_intersect(shingles, "original")).cast("bigint")
        total_size = size(shingles).cast("bigint") + size("original")
        return intersection_size * (100 + min_percent) >= total_size * min_percent

    near_duplicates = materialize(
        join_lookup(copies, originals, ["first_text"])
        .filter(let(compute_shingles(unshared_lines), meets_jaccard_threshold))
        .select("text_key", "first_text", "shared")
    )
    # If an original is itself a near duplicate, its output may differ from the version compared.
    unstable_originals = near_duplicates.selectExpr("text_key AS first_text")
    preserved = join_lookup(
        near_duplicates,
        sources.bounding(unstable_originals),
        ["first_text"],
        "left_anti",
    )
    return dropped_lines.frame.join(preserved, "text_key", "left").select(
        "text_key", coalesce(unshared_lines, "dropped").alias("dropped")
    )
