"""Information-theoretic sanitisation (after Sánchez and Batet, 2016), in DataFrame operations only.

Masking an identifier is not enough if it can be inferred from its context. Every identifier in the
corpus is a protected *entity*, and the *disclosure* of a term is the fraction of an entity's
information content that the term carries, estimated from document co-occurrence:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for an unrelated term and 1 for a term that never occurs without the entity. A term that
reaches the disclosure threshold is generalised to a stem (``Okonkwo`` to ``oko*``), or redacted if
the stem also reaches it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from nightporter.functions.columns import evaluate_once
from nightporter.llm.identifiers import extract_digits, find_identifiers, sort_findings
from nightporter.llm.spans import let, replace_spans, prefix_scan, span
from nightporter.operators.graphs import find_roots
from nightporter.operators.joins import skew_join, repartition_for_fanout
from nightporter.operators.sieve import build_bloom_filter
from nightporter.sources.scratch import materialize, shuffles_released

_WORD_CHARS = r"a-z\p{L}\p{M}\p{N}"
_PARTIAL_WORDS_PATTERN = rf"\A[{_WORD_CHARS}]+|(?<![{_WORD_CHARS}])[{_WORD_CHARS}]++\z"
_REDACTION_MARKER = "[REDACTED]"
_SHINGLE_TERMS = 3
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string, replacement: string>>"


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[{_WORD_CHARS}]+"), 0)


def _explode_distinct_terms() -> Column:
    return explode(array_distinct(_extract_terms(lower("text")))).alias("term")


def _group_near_duplicates(texts: DataFrame) -> DataFrame:
    """Map each ``digest`` to its near-duplicate group id, ``family``.

    Each shingle is assigned to the longest text that contains it. A text is a near duplicate of
    the text that owns the largest number of its shingles, unless that is the text itself.
    """

    def hash_shingles(terms: Column) -> Column:
        return transform(
            terms, lambda _, i: xxhash64(F.slice(terms, i + 1, _SHINGLE_TERMS))
        )

    shingle = explode(
        array_distinct(let(_extract_terms(lower("text")), hash_shingles))
    ).alias("shingle")
    with_size = texts.select("digest", "text", evaluate_once(size=F.length("text")))
    shingles = materialize(with_size.select("digest", "size", shingle))
    owners = shingles.groupBy("shingle").agg(
        expr("max(struct(size, digest)).digest parent")
    )
    overlap_counts = (
        skew_join(shingles, owners, ["shingle"]).groupBy("digest", "parent").count()
    )
    edges = overlap_counts.groupBy("digest").agg(
        expr("max(struct(count, parent)).parent parent")
    )
    roots = find_roots(
        materialize(edges.filter("digest <> parent").toDF("node", "parent"))
    )
    joined = skew_join(
        texts, roots.selectExpr("node digest", "root"), ["digest"], "left"
    )
    return joined.selectExpr("digest", "coalesce(root, digest) family")


def _hits_to_spans(hits: Column) -> Column:
    """Convert sorted hits (term ``number`` and ``size``) to ``_SPANS_TYPE`` spans in ``text``."""

    def build_spans(segments: Column) -> Column:
        def offset_delta(hit: Column, i: Column) -> Column:
            start = coalesce(get(hits, i - 1)["number"] + 1, lit(0))
            return F.length(
                array_join(F.slice(segments, start + 1, hit["number"] + 1 - start), "")
            )

        def to_span(hit: Column, end: Column) -> Column:
            return span(
                end - hit["size"], end, kind=lit("term"), replacement=hit["replacement"]
            )

        ends = prefix_scan(transform(hits, offset_delta), lambda acc, x: acc + x)
        return zip_with(hits, ends, to_span)

    segment_pattern = lit(rf"\G[^{_WORD_CHARS}]*+[{_WORD_CHARS}]+")
    return let(regexp_extract_all("text", segment_pattern, 0), build_spans)


def _to_mask_span(finding: Column) -> Column:
    mask = concat(lit("["), upper(finding["kind"]), lit("]"))
    return span(
        finding["start"], finding["end"], kind=finding["kind"], replacement=mask
    )


def _drop_masked_terms(spans: Column) -> Column:
    """Drop term spans contained in an identifier span. The spans must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(current: Column, i: Column) -> Column:
            return (
                (current["kind"] != "term")
                | (i == 0)
                | (current["end"] > get(max_ends, i - 1))
            )

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans["end"], greatest), filter_spans)


def _apply_replacements(text: Column, spans: Column) -> Column:
    """Replace the sorted spans in the text. Overlapping spans use only the first replacement."""

    def resolve_overlaps(max_ends: Column) -> Column:
        def trim_span(current: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            value = when(
                current["start"] >= prev_end, current["replacement"]
            ).otherwise("")
            return span(
                greatest(current["start"], prev_end),
                get(max_ends, i),
                replacement=value,
            )

        return transform(spans, trim_span)

    disjoint_spans = let(prefix_scan(spans["end"], greatest), resolve_overlaps)
    replaced = replace_spans(text, disjoint_spans, lambda s: s["replacement"])
    return when(F.size(spans) > 0, replaced).otherwise(text)


def _normalise_identifier(finding: Column) -> Column:
    """Return a canonical ``kind:value`` key that ignores case and digit formatting."""
    is_number = finding["kind"].isin("card", "phone")
    value = when(is_number, extract_digits(finding["value"])).otherwise(
        lower(finding["value"])
    )
    return concat(finding["kind"], lit(":"), value)


@dataclass(frozen=True)
class Sanitiser:
    """Masks identifiers and generalises or redacts the terms that reveal them.

    ``names`` are protected in addition to pattern-matched identifiers. A term is revealing if its
    disclosure is at least ``threshold``. Rare words can reach that by chance, so the term must also
    co-occur with the entity in ``min_support`` distinct texts, or appear within ``reach``
    characters of it, as a name would. Terms generalise to their first ``stem_length`` characters.

    A revealing term is replaced in all texts if ``min_support`` independent texts link it to the
    entity. A single text and its near duplicates cannot rule out chance, so with only that evidence
    the term is replaced just in texts that contain an identifier, unless ``everywhere`` is set.
    """

    names: Sequence[str] = ()
    threshold: float = 0.9
    min_support: int = 2
    reach: int = 40
    stem_length: int = 3
    everywhere: bool = False

    def _stem(self) -> Column:
        return concat(substring("term", 1, self.stem_length), lit("*"))

    def _with_stems(self, df: DataFrame) -> DataFrame:
        """Explode each row into two: one with the original ``term`` and one with its stem."""
        return df.withColumn("term", explode(array("term", self._stem())))

    def _screened(self, documents: DataFrame) -> DataFrame:
        """Add each text's ``digest`` and the identifiers ``found`` in it."""
        findings = evaluate_once(found=find_identifiers(col("text"), self.names))
        return documents.select("*", findings, xxhash64("text").alias("digest"))

    def _mentioned(self, characters: Column) -> Column:
        """Return each detected ``entity`` with its context terms (``beside``).

        ``characters`` is the text as a character array, padded with spaces on both sides.
        """

        def to_mention(finding: Column) -> Column:
            length = finding["end"] - finding["start"] + 2 * self.reach + 2
            context = F.slice(
                characters, finding["start"].cast("int") + 1, length.cast("int")
            )
            whole_words = regexp_replace(
                array_join(context, ""), _PARTIAL_WORDS_PATTERN, ""
            )
            terms = _extract_terms(lower(whole_words))
            return struct(
                _normalise_identifier(finding).alias("entity"), terms.alias("beside")
            )

        return transform("found", to_mention)

    def _holders(self, documents: DataFrame) -> DataFrame:
        """Return the distinct texts that contain identifiers.

        The columns are ``digest``, ``text``, ``copies`` and ``mentioned``.
        """
        pii_texts = self._screened(documents.select("text")).filter(F.size("found") > 0)
        distinct = pii_texts.groupBy("digest", "text", "found").agg(
            count("*").alias("copies")
        )
        padding = lit(" " * (self.reach + 1))
        mentions = let(split(concat(padding, "text", padding), ""), self._mentioned)
        return materialize(distinct.withColumn("mentioned", mentions).drop("found"))

    def _in_same_texts(
        self,
        pii_texts: DataFrame,
        mentions: DataFrame,
        frequencies: DataFrame,
        size: int,
    ) -> DataFrame:
        """Count co-occurrences (``n_both``) of candidate term-entity pairs meeting ``min_support``.

        Entities that occur in the same texts have equal disclosure, so only one representative is
        used. This avoids a cross product of entities and terms for a heavily duplicated text such
        as a contact directory. A pair is ``established`` if it still meets ``min_support`` when
        near duplicates count as one text.
        """
        grouped = mentions.filter(col("texts") >= self.min_support).groupBy(
            "digest", "signature"
        )
        entities = materialize(
            grouped.agg(F.min("entity").alias("entity")).drop("signature")
        )
        texts = repartition_for_fanout(
            skew_join(pii_texts, entities, ["digest"], "left_semi"), "digest"
        )
        terms = self._with_stems(
            texts.select("digest", "copies", _explode_distinct_terms())
        )
        terms = materialize(
            terms.groupBy("digest", "term").agg(F.sum("copies").alias("copies"))
        )

        # A term's co-occurrence count across all entities is an upper bound for any single entity.
        # Before the join, prune terms whose bound misses the threshold for the rarest possible one.
        count_aggs = [count("*").alias("support"), F.sum("copies").alias("n_both")]
        has_support = col("support") >= self.min_support
        min_confidence = min(1, self.min_support / size) ** (1 - self.threshold) * (
            1 - 1e-9
        )
        candidates = (
            terms.groupBy("term")
            .agg(*count_aggs)
            .filter(has_support)
            .join(frequencies, "term")
        )
        candidates = candidates.filter(col("n_both") >= col("n_term") * min_confidence)
        with_family = materialize(
            skew_join(entities, _group_near_duplicates(texts), ["digest"])
        )
        pairs = skew_join(
            skew_join(terms, candidates, ["term"], "left_semi"), with_family, ["digest"]
        )
        is_established = (count_distinct("family") >= self.min_support).alias(
            "established"
        )
        pairs = pairs.groupBy("term", "entity").agg(*count_aggs, is_established)
        return pairs.filter(has_support).drop("support")

    def _side_by_side(self, pii_texts: DataFrame) -> DataFrame:
        """Count co-occurrences (``n_both``) within ``reach`` characters per term-entity pair."""
        mentions = pii_texts.select("digest", "copies", inline("mentioned"))
        pairs = mentions.withColumn("term", explode("beside")).drop("beside").distinct()
        per_pair = self._with_stems(pairs).groupBy("term", "entity")
        return per_pair.agg(
            F.sum("copies").alias("n_both"), lit(False).alias("established")
        )

    def _revealing(self, documents: DataFrame, pii_texts: DataFrame) -> DataFrame:
        n_docs = max(1, documents.count())
        counts = self._with_stems(
            documents.select(_explode_distinct_terms()).groupBy("term").count()
        )
        frequencies = materialize(
            counts.groupBy("term").agg(F.sum("count").alias("n_term"))
        )
        entity = explode(array_distinct("mentioned.entity")).alias("entity")
        text_entities = pii_texts.select("digest", "copies", entity)
        entities = materialize(
            text_entities.groupBy("entity").agg(
                count("*").alias("texts"),
                bit_xor("digest").alias("signature"),
                F.sum("copies").alias("n_entity"),
            )
        )
        mentions = skew_join(text_entities, entities, ["entity"])
        pairs = self._in_same_texts(pii_texts, mentions, frequencies, n_docs)
        pairs = skew_join(
            pairs.union(self._side_by_side(pii_texts)), frequencies, ["term"]
        )
        pairs = skew_join(pairs, entities.filter(col("n_entity") < n_docs), ["entity"])

        disclosure = 1 - log(col("n_both") / col("n_term")) / log(
            col("n_entity") / n_docs
        )
        max_disclosure = F.max(struct(disclosure.alias("disclosure"), "entity")).alias(
            "strongest"
        )
        is_established = bool_or(col("established") & (disclosure >= self.threshold))
        terms = pairs.groupBy("term").agg(
            max_disclosure, is_established.alias("established")
        )
        terms = terms.select("term", "strongest.*", "established")
        return materialize(terms.filter(col("disclosure") >= self.threshold))

    def revealing_terms(self, documents: DataFrame) -> DataFrame:
        """Return each revealing ``term`` or stem, its top ``disclosure`` and matching ``entity``.

        Terms are lowercase sequences of letters and digits. Probabilities are computed over all
        rows, including duplicates, and a stem's count is the sum of its terms' counts. Entities
        present in every row carry no information and are ignored. A term is ``established`` if
        independent texts link it to an entity that it reveals.
        """
        return self._revealing(documents, self._holders(documents))

    def _hits(
        self, texts: DataFrame, revealing: DataFrame, condition: Column
    ) -> DataFrame:
        """Return a ``hit`` for each occurrence of a revealing term that satisfies ``condition``."""
        is_stem = col("term").endswith("*")
        stems = revealing.filter(is_stem).selectExpr("term stem", "true tells")
        terms = revealing.filter(~is_stem & condition).select(
            "term", self._stem().alias("stem")
        )
        is_safe_stem = col("tells").isNull() & (F.length("term") > self.stem_length)
        replacement = (
            when(is_safe_stem, col("stem"))
            .otherwise(_REDACTION_MARKER)
            .alias("replacement")
        )
        terms = materialize(
            skew_join(terms, stems, ["stem"], "left").select("term", replacement)
        )
        bloom_filter = build_bloom_filter(terms.select("term"))

        def find_candidates(cells: Column) -> Column:
            def to_candidate(word: Column, index: Column) -> Column:
                indexed_word = struct(index.alias("number"), word.alias("word"))
                return when(bloom_filter(lower(word), cells), indexed_word)

            return transform(_extract_terms(col("text")), to_candidate)

        # Reference the Bloom filter cells only once, so they are read in place, not copied per row.
        texts = texts.select("digest", "text", bloom_filter.cells.alias("cells"))
        candidates = texts.select(
            "digest", let(col("cells"), find_candidates).alias("suspects")
        )
        words = candidates.select("digest", inline(array_compact("suspects")))
        words = words.selectExpr(
            "digest", "number", "length(word) size", "lower(word) term"
        )
        matches = skew_join(words, terms, ["term"])
        return matches.select(
            "digest", struct("number", "size", "replacement").alias("hit")
        )

    def sanitise(self, documents: DataFrame) -> DataFrame:
        """Add the replaced ``spans`` and the ``sanitised`` text to each document.

        Each span has ``start`` and ``end`` offsets in code points, a ``kind`` (the identifier kind
        or ``term``) and a ``replacement``. Spans are sorted by start, then by kind. Identifiers are
        masked with their kind, e.g. ``[EMAIL]``. Null texts and texts without spans are unchanged.
        """
        with shuffles_released(documents.sparkSession):
            pii_texts = self._holders(documents)
            revealing = self._revealing(documents, pii_texts)
            hits = self._hits(
                repartition_for_fanout(pii_texts, "digest"), revealing, lit(True)
            )
            is_global = col("established") | lit(self.everywhere)
            if has_global_terms := not revealing.filter(is_global).isEmpty():
                texts = documents.select("text", evaluate_once(digest=xxhash64("text")))
                hits = hits.union(self._hits(texts, revealing, is_global))
            sorted_hits = sort_array(collect_set("hit")).alias("hits")
            hits = materialize(hits.groupBy("digest").agg(sorted_hits))

        packed = documents.drop("spans", "sanitised").select(
            struct("*").alias("document")
        )
        scanned = self._screened(packed.select("document", "document.text"))
        # Filter before the join so that only texts that may have hits are shuffled.
        is_candidate = F.size("found") > 0
        if has_global_terms:
            is_candidate |= build_bloom_filter(hits.select("digest"))(col("digest"))
        candidates = skew_join(
            scanned.filter(is_candidate).drop("text"), hits, ["digest"], "left"
        )
        no_spans = array().cast(_SPANS_TYPE)
        terms = when(col("hits").isNotNull(), _hits_to_spans(col("hits"))).otherwise(
            no_spans
        )
        spans = let(
            sort_findings(concat(transform("found", _to_mask_span), terms)),
            _drop_masked_terms,
        )
        candidates = candidates.select("*", "document.text")
        changed = candidates.select("document.*", evaluate_once(spans=spans))
        unchanged = scanned.filter(~is_candidate).select(
            "document.*", no_spans.alias("spans")
        )
        sanitised = _apply_replacements(col("text"), col("spans"))
        return changed.union(unchanged).withColumn("sanitised", sanitised)
