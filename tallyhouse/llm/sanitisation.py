"""Hiding personal identifiers, and the terms that give them away, with built-in functions only.

Masking an e-mail address is of little use if its owner's rare surname stays beside it. So every identifier in the
corpus is a protected entity, and terms are judged by information theory (Sánchez and Batet, 2016):

    disclosure(term, entity) = PMI(term; entity) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

At 1, the term tells all that there is to know about which entity is meant. Probabilities are shares of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import identifiers
from tallyhouse.llm.expressions import (
    TERM_CHAR_PATTERN,
    bind_once,
    indices,
    terms,
    text_or_empty,
)
from tallyhouse.llm.frames import deduplicate_by_id, exclude_ids
from tallyhouse.sources.scratch import materialize_lookup, materialize

TERM_KIND = "term"
KINDS = (*identifiers.KINDS, TERM_KIND)
REDACTION_PLACEHOLDER = "[REMOVED]"
MAX_COMMON_TERMS = 100_000


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term reveals too much.

    A term co-occurs with an entity if it stands anywhere in the same document, outside the identifiers. It is hidden,
    in all documents, from a disclosure of `max_disclosure` on, provided that the documents they share show the entity
    in `min_contexts` different surroundings, of `context_words` on each side. At 1, a word found only in the documents
    of one identifier is hidden, as a surname would have to be; more asks for evidence that copies of one sentence
    cannot give. A term is generalised to its first `stem_letters` if that stem holds too little information to reach
    the limit, and otherwise removed.
    """

    max_disclosure: float = 0.95
    context_words: int = 10
    min_contexts: int = 1
    stem_letters: int = 2


def find_sensitive_spans(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """`doc_id` and `spans` of every document (`doc_id`, `text`): its identifiers and its revealing terms.

    A span has a `start` and an exclusive `end` in code points, a `kind` and a `replacement`. Spans are ordered by
    start and then as in `KINDS`. Identifiers of different kinds may overlap; terms overlap nothing. Null and empty
    texts have no spans, and texts of any length are searched in full. Rows without an id are left out, rows that
    share one count once, and other columns are ignored. An empty table gives no rows.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    listed = texts.select("doc_id").join(
        _spans_by_document(texts, policy), "doc_id", "left"
    )
    spans = F.transform(
        "spans", lambda span: span.dropFields("precedence", "covered_to")
    )
    return listed.withColumn("spans", F.coalesce(spans, F.array()))


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """The documents with all their columns, and every one of the `sensitive_spans` replaced in their `text`."""
    documents = deduplicate_by_id(documents)
    spans = materialize_lookup(
        _spans_by_document(documents.select("doc_id", "text"), policy), "spans"
    )
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )
    text = F.coalesce(_replace_spans(F.col("row.text"), F.col("spans")), "row.text")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def revealing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Each lower-cased `term` that the policy hides, with its highest `disclosure` and its `replacement`."""
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    mentioning = _documents_with_mentions(texts, _find_mentions(texts), policy)
    return _find_disclosive_terms(
        mentioning, _count_term_documents(texts, mentioning), texts.count(), policy
    )


def _spans_by_document(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    mentions = _find_mentions(texts)
    mentioning = _documents_with_mentions(texts, mentions, policy)
    term_counts = _count_term_documents(texts, mentioning)
    revealing = materialize_lookup(
        _find_disclosive_terms(mentioning, term_counts, texts.count(), policy),
        "revealing-terms",
    )
    mask = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    masked = mentions.select("doc_id", "kind", "start", "end", mask)
    spans = masked.unionByName(_find_term_spans(texts, term_counts, revealing))

    spans = spans.withColumn(
        "precedence", F.array_position(F.lit(list(KINDS)), F.col("kind"))
    )
    in_order = Window.partitionBy("doc_id").orderBy("start", "precedence")
    covered_to = F.coalesce(
        F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    overlaps = (covered_to > F.col("start")) | (
        F.lead("start").over(in_order) < F.col("end")
    )
    spans = spans.withColumn(
        "hidden", (overlaps & (F.col("kind") == TERM_KIND)).eqNullSafe(True)
    ).filter(~F.col("hidden"))
    span = F.struct("start", "precedence", "end", "kind", "replacement", "covered_to")
    listed = F.sort_array(F.collect_list(span)).alias("spans")
    return spans.withColumn("covered_to", covered_to).groupBy("doc_id").agg(listed)


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Every identifier with its position and a hash of the `entity`."""
    patterns = F.create_map(
        *(F.lit(item) for entry in identifiers.PATTERNS.items() for item in entry)
    )
    searched = texts.filter(F.col("text").rlike(identifiers.PREFILTER_PATTERN))
    searched = searched.select("*", F.explode(patterns).alias("kind", "pattern"))
    found = identifiers.find_occurrences(searched, "doc_id", "kind")

    kind, match = F.col("kind"), F.col("match")
    entity = F.when(
        identifiers.is_valid(kind, match),
        F.xxhash64(kind, identifiers.normalize_identifier(kind, match)),
    )
    placed = identifiers.with_positions(
        found.withColumn("entity", entity), "doc_id", "kind"
    )
    return materialize(
        placed.dropna(subset="entity").select(
            "doc_id", "kind", "start", "end", "entity"
        ),
        "mentions",
    )


def _documents_with_mentions(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Each document with an identifier: its distinct `terms` outside them, and its `mentions`.

    A mention is an `entity` and a hash of the words around it, its `setting`. An identifier is one word there.
    """

    def stretch(items: Column, start: Column, end: Column) -> Column:
        return F.transform(
            indices(end - start), lambda step: F.get(items, (start + step).cast("int"))
        )

    def words(characters: Column) -> Column:
        def terms_between(start: Column, end: Column) -> Column:
            return terms(F.lower(F.array_join(stretch(characters, start, end), "")))

        def up_to_end_of(span: Column) -> Column:
            return F.concat(
                terms_between(span["covered_to"], span["start"]),
                F.array(F.lit(REDACTION_PLACEHOLDER)),
            )

        rest = terms_between(F.array_max("spans.end"), F.size(characters))
        return F.concat(F.flatten(F.transform("spans", up_to_end_of)), rest)

    def settings(words: Column) -> Column:
        def setting(word: Column, at: Column) -> Column:
            around = stretch(
                words, at - policy.context_words, at + policy.context_words + 1
            )
            return F.when(word == REDACTION_PLACEHOLDER, F.xxhash64(around))

        return F.array_compact(F.transform(words, setting))

    earlier = (
        Window.partitionBy("doc_id")
        .orderBy("start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = mentions.withColumn(
        "covered_to", F.coalesce(F.max("end").over(earlier), F.lit(0))
    )
    listed = F.sort_array(
        F.collect_list(F.struct("start", "kind", "end", "covered_to", "entity"))
    ).alias("spans")
    found = texts.join(
        materialize_lookup(spans.groupBy("doc_id").agg(listed), "identifier-spans"),
        "doc_id",
    )
    found = found.withColumn("words", bind_once(F.split("text", ""), words))
    placed = F.arrays_zip(
        F.col("spans.entity").alias("entity"),
        bind_once(F.col("words"), settings).alias("setting"),
    )
    distinct = F.array_remove(F.array_distinct("words"), REDACTION_PLACEHOLDER)
    return materialize(
        found.select("doc_id", distinct.alias("terms"), placed.alias("mentions")),
        "mentioning",
    )


def _distinct_terms(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        F.explode(F.array_distinct(terms(F.lower(text_or_empty())))).alias("term"),
    )


def _count_term_documents(texts: DataFrame, mentioning: DataFrame) -> DataFrame:
    held = (
        _distinct_terms(exclude_ids(texts, mentioning))
        .select("term")
        .union(mentioning.select(F.explode("terms")))
    )
    return materialize(
        held.groupBy("term").agg(F.count("*").alias("with_term")), "term-counts"
    )


def _group_entity_mentions(
    mentioning: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """The documents and settings of each entity, and the number of its documents, `with_entity`.

    Entities with the same sightings give every term the same score, so one stands for all. Otherwise a directory
    would pair each of its addresses with each of its names.
    """
    seen = mentioning.select("doc_id", F.inline("mentions"))
    if policy.min_contexts <= 1:
        seen = seen.withColumn("setting", F.lit(0))
    seen = seen.distinct()
    entities = seen.groupBy("entity").agg(
        F.count_distinct("doc_id").alias("with_entity"),
        F.count_distinct("setting").alias("contexts"),
        F.bit_xor(F.xxhash64("doc_id", "setting")).alias("digest"),
    )
    alike = entities.filter(F.col("contexts") >= policy.min_contexts).groupBy(
        "with_entity", "digest"
    )
    return seen.join(
        materialize_lookup(alike.agg(F.min("entity").alias("entity")), "entity-counts"),
        "entity",
    )


def _find_disclosive_terms(
    mentioning: DataFrame, counts: DataFrame, n_documents: int, policy: DisclosurePolicy
) -> DataFrame:
    term_counts = counts.withColumn("stem", F.left("term", F.lit(policy.stem_letters)))
    together = mentioning.join(
        materialize_lookup(_group_entity_mentions(mentioning, policy), "sightings"),
        "doc_id",
    )
    pairs = (
        together.withColumn("term", F.explode("terms"))
        .groupBy("entity", "with_entity", "term")
        .agg(
            F.count_distinct("doc_id").alias("with_both"),
            F.count_distinct("setting").alias("contexts"),
        )
    )
    pairs = pairs.filter(F.col("contexts") >= policy.min_contexts)
    # A frequent term stands beside a great many entities, but with few different counts.
    pairs = (
        pairs.select("term", "with_both", "with_entity")
        .distinct()
        .join(term_counts, "term")
    )
    information = F.log(F.lit(n_documents) / F.col("with_entity"))
    disclosure = 1 + F.try_divide(
        F.log(F.col("with_both") / F.col("with_term")), information
    )
    revealing = (
        pairs.filter(disclosure >= policy.max_disclosure)
        .groupBy("term", "stem")
        .agg(
            F.max(disclosure).alias("disclosure"),
            F.min(information).alias("least_information"),
        )
    )

    # A stem is at least as common as its commonest term, and cannot reveal more than its own information.
    stems = term_counts.groupBy("stem").agg(
        F.log(F.lit(n_documents) / F.max("with_term")).alias("stem_information")
    )
    is_harmless = F.col("stem_information") < policy.max_disclosure * F.col(
        "least_information"
    )
    replacement = F.when(is_harmless, F.concat("stem", F.lit("*"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    return revealing.join(materialize_lookup(stems, "stems"), "stem").select(
        "term", "disclosure", replacement.alias("replacement")
    )


def _find_term_spans(
    texts: DataFrame, term_counts: DataFrame, revealing: DataFrame
) -> DataFrame:
    """Find the documents with a revealing term, and only in those work out where every term stands.

    The commonest harmless terms are put aside first. They are most of the rows, and all of the skew, in a join
    with more revealing terms than can be broadcast.
    """
    everyday = (
        term_counts.join(revealing, "term", "left_anti")
        .orderBy(F.desc("with_term"))
        .limit(MAX_COMMON_TERMS)
    )
    unusual = _distinct_terms(texts).join(
        materialize_lookup(everyday.select("term"), "everyday-terms"),
        "term",
        "left_anti",
    )
    holders = unusual.join(revealing, "term", "left_semi").select("doc_id").distinct()
    searched = texts.join(materialize_lookup(holders, "holders"), "doc_id").withColumn(
        "pattern", F.lit(f"{TERM_CHAR_PATTERN}+")
    )
    found = identifiers.find_occurrences(searched, "doc_id").withColumn(
        "term", F.lower("match")
    )
    placed = identifiers.with_positions(
        found.join(revealing, "term", "left"), "doc_id"
    ).dropna(subset="replacement")
    return placed.select(
        "doc_id", F.lit(TERM_KIND).alias("kind"), "start", "end", "replacement"
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced, where overlapping spans become one. Null if `spans` is."""

    def rebuilt(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def up_to_end_of(span: Column) -> Column:
            is_apart = span["start"] >= span["covered_to"]
            return F.when(
                is_apart,
                F.concat(
                    between(span["covered_to"], span["start"]), span["replacement"]
                ),
            )

        return F.concat_ws(
            "",
            F.transform(spans, up_to_end_of),
            between(F.array_max(spans["end"]), F.size(characters)),
        )

    # In an array of characters, a position is found without scanning the text from its start.
    return F.when(spans.isNotNull(), bind_once(F.split(text, ""), rebuilt))
