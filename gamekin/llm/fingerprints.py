"""I-Match document fingerprints in pure Spark SQL.

A text is reduced to its distinct mid-frequency terms, and the sorted terms are hashed (Chowdhury et al.,
"Collection statistics for fast duplicate document detection", 2002). One changed term changes that hash, so the text
is also hashed under several random subsets of the lexicon (Kolcz et al., "Improved robustness of signature-based
near-replica detection via lexicon randomization", 2004). The subsets range from dense to sparse. Dense subsets tolerate
only small edits and sparse ones tolerate large edits, so the fraction of matching signatures measures similarity.
"""

import math
import random
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.llm.expressions import let, null_to_empty
from gamekin.operators.joins import skew_aware_join

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Keep terms with a document frequency between 0.01% and 10%.
IDF_BAND = (math.log(10), math.log(10_000))
# A subset with h halvings samples each lexicon term with probability 2^-h. The sparsest are for the longest texts.
HALVINGS = tuple(halvings for halvings in range(1, 15) for _ in range(4))
# Subsets with at least this many halvings together cover only an eighth of the terms, so they use a prefiltered array.
SPARSE_HALVINGS = 6


def build_lexicon(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return ``(term)``: the hashes of terms whose IDF, ``ln(rows / rows with the term)``, is in the inclusive band.

    All rows are counted, including duplicates and rows without text. Regardless of corpus size, the lexicon has at most
    ``exp(upper bound)`` times as many terms as the average document.
    """
    n_docs = documents.count()
    min_docs, max_docs = (n_docs * math.exp(-idf) for idf in reversed(idf_band))
    terms_df = documents.select(
        F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )
    doc_freq_df = terms_df.groupBy(F.xxhash64("term").alias("term")).count()
    return doc_freq_df.filter(
        F.col("count").between(min_docs * (1 - 1e-12), max_docs * (1 + 1e-12))
    ).select("term")


def fingerprint_texts(
    texts: DataFrame,
    lexicon: DataFrame,
    *,
    keys: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
    halvings: Sequence[int] = HALVINGS,
    min_terms: int = 3,
) -> DataFrame:
    """Return ``(*keys, *carry, n_terms, fingerprint)`` for each distinct combination of keys and ``text``.

    A fingerprint is a dot-separated list of hex signatures: one for the full lexicon, then one per subset. A subset
    that contains none of the text's terms has an empty signature. A text with fewer than ``min_terms`` lexicon terms
    cannot be reliably distinguished from others, so its first signature hashes all its distinct terms instead.

    Null text is treated as empty, null keys are grouped like any other value, duplicate rows are deduplicated, and
    empty input yields no rows. ``carry`` columns pass through, and other non-key columns are dropped. If ``texts`` is
    partitioned by one of its keys, terms are not shuffled.
    """
    text = null_to_empty("text")
    key_aliases = {f"key_{index}": key for index, key in enumerate(keys)}
    tokenized_df = texts.select(
        *(F.col(key).alias(alias) for alias, key in key_aliases.items()),
        F.struct(*carry).alias("carried"),
        F.xxhash64(text).alias("whole"),
        F.explode(
            F.array(
                F.array_distinct(
                    F.transform(_extract_terms(text), lambda term: F.xxhash64(term))
                )
            )
        ).alias("words"),
    )
    payload = F.struct(
        F.col("carried").alias("columns"),
        F.xxhash64(F.sort_array("words")).alias("all_terms"),
    )
    words_df = tokenized_df.withColumn("carried", F.explode(F.array(payload)))
    words_df = words_df.select(
        *key_aliases,
        "carried",
        "whole",
        F.posexplode_outer("words").alias("place", "term"),
    )
    # Attach the payload only to each text's first term. That row also keeps texts without lexicon terms in the result.
    payload = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("carried"))
    terms_df = words_df.select(*key_aliases, "whole", payload.alias("carried"), "term")
    joined_df = skew_aware_join(
        terms_df, lexicon.select("term", F.col("term").alias("kept")), "term", "left"
    )
    subsets = list(
        zip(
            subset_masks(halvings),
            (count >= SPARSE_HALVINGS for count in halvings),
            strict=True,
        )
    )
    in_sparse = reduce(
        or_,
        (
            F.col("kept").bitwiseAND(mask) == 0
            for mask, is_sparse in subsets
            if is_sparse
        ),
        F.lit(False),
    )
    filtered_df = joined_df.filter(
        "kept IS NOT NULL OR carried IS NOT NULL"
    ).withColumn("few", F.when(in_sparse, F.col("kept")))
    grouped_df = filtered_df.groupBy(*key_aliases, "whole").agg(
        F.first("carried", ignorenulls=True).alias("carried"),
        F.sort_array(F.collect_set("kept")).alias("terms"),
        F.sort_array(F.collect_set("few")).alias("sparse_terms"),
    )

    terms = F.col("terms")
    primary_signature = F.hex(
        F.when(F.size(terms) >= min_terms, F.xxhash64(terms)).otherwise(
            F.col("carried.all_terms")
        )
    )
    subset_signatures = [
        _signature(F.col("sparse_terms") if is_sparse else terms, mask)
        for mask, is_sparse in subsets
    ]
    return grouped_df.select(
        *(F.col(alias).alias(key) for alias, key in key_aliases.items()),
        "carried.columns.*",
        F.size(terms).cast("long").alias("n_terms"),
        F.lower(F.concat_ws(".", primary_signature, *subset_signatures)).alias(
            "fingerprint"
        ),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures in two fingerprints, ignoring positions where both are empty."""
    signatures = F.split(left, r"\."), F.split(right, r"\.")
    matches = F.zip_with(
        *signatures, lambda a, b: F.when((a != "") | (b != ""), a == b)
    )
    return let(
        F.array_compact(matches),
        lambda flags: F.size(F.array_remove(flags, False)) / F.size(flags),
    )


def subset_masks(halvings: Sequence[int]) -> list[int]:
    """Generate a random bitmask per subset. A term is in the subset if all masked bits of its hash are 0."""
    rng = random.Random(0)
    return [
        sum(1 << bit for bit in sorted(range(63), key=lambda _: rng.random())[:count])
        for count in halvings
    ]


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _signature(terms: Column, mask: int) -> Column:
    subset = F.filter(terms, lambda term: term.bitwiseAND(mask) == 0)
    return let(
        subset,
        lambda subset_terms: F.when(
            F.size(subset_terms) > 0, F.hex(F.xxhash64(subset_terms))
        ).otherwise(""),
    )
