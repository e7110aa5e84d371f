"""Detects credentials in text using only Spark SQL expressions.

Regular expressions match known secret formats. Any other long token is scored by two first-order character
Markov models, one of random strings and one of ordinary identifiers, and is flagged as a secret if it is far
more likely under the first.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    pmod,
    posexplode,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfwing.llm.documents import (
    doc_id,
    doc_key,
    sample_training_rows,
    valid_utf8_text,
)
from shelfwing.operators.skew import join_lookup_table

# Token characters map to states 1 and up. State 0 is the start state and also represents any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
N_STATES = len(ALPHABET) + 1

SAMPLE_DOCUMENTS = 500

# This threshold flags under 1% of long identifiers in common Python libraries and over 97% of keys of 20+ characters.
MIN_BITS = 16.0

# Common source code words, used to generate identifiers for training.
CODE_WORDS = """
    access add all api append args array async attribute auth base batch binary block buffer build by bytes cache
    callback change check child class client close column compile config connection context convert copy count create
    data debug decode default delete dict dtype dynamic empty enable encoding equal error event exception execute
    exists expr factory fetch field file filter find fixed flag float for format frame from function get global graph
    group handler hash helper host http id import index info init input int invalid is item iterator job join json key
    label layout length level library limit list load lock logger lookup make mapping mask matrix max memory merge
    message method min model module multi name new next node not null number object of offset open option output
    overflow package params parser path pipeline policy prefix process property proxy query queue range raw read regex
    remove request resolve response result row run safe schema search sequence set size skip socket source split sql
    stack stream string subtype support symbol system table task thread timeout to token trace type unique unknown
    update url user util value vector version view visit warning weight window with worker wrapper write zone
""".split()

# A token with fewer distinct characters, such as a separator line, is never considered random regardless of its score.
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. Capture group ``group`` holds the secret, of at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
LONG_TOKEN_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{16,}")


def _encode_states(token: Column) -> Column:
    return transform(split(token, ""), lambda char: position(char, lit(ALPHABET)))


def _encode_transitions(token: Column) -> Column:
    """Encode the transition into each character as ``N_STATES * previous state + state``."""

    def to_transition_ids(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * N_STATES + state,
        )

    return transform(array(_encode_states(token)), to_transition_ids)[0]


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 ratio of each transition's probability in random strings to its probability in ordinary ones."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Estimate transition probabilities from ``sample`` strings labelled by ``is_random``, with add-one smoothing.

        Rows with a null are ignored. With no samples, both models are uniform and no token is classified as random.
        """
        labelled_df = samples.filter("is_random IS NOT NULL AND sample != ''")
        transitions_df = labelled_df.select(
            "is_random", explode(_encode_transitions(col("sample"))).alias("step")
        )
        counts, totals = Counter(), Counter()
        for is_random, transition, count in (
            transitions_df.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, transition] = count
            totals[is_random, transition // N_STATES] += count

        def smoothed_prob(is_random: bool, transition: int) -> float:
            return (counts[is_random, transition] + 1) / (
                totals[is_random, transition // N_STATES] + N_STATES
            )

        return cls(
            tuple(
                math.log2(smoothed_prob(True, i) / smoothed_prob(False, i))
                for i in range(N_STATES**2)
            )
        )

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token in bits. Positive values favour the random model."""
        log_ratios = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def generate_training_samples(
    documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training data from up to ``max_documents`` texts, for a corpus with no labelled secrets.

    Each group of three words yields a negative sample, an identifier in a common naming style, so that the
    corpus's own languages count as ordinary, and a positive sample, a digest in a common key encoding. Every
    second identifier uses ``CODE_WORDS`` instead, since prose lacks many character bigrams found in code.
    """
    texts_df = sample_training_rows(
        documents.select(doc_id(), valid_utf8_text()), "doc_id", max_documents
    )
    words = regexp_extract_all("text", lit("(?<![A-Za-z0-9])[A-Za-z]++(?![0-9])"), 0)
    triples_expr = "transform(sequence(1, size(words), 3), at -> slice(words, at, 3))"
    word_indices = (
        pmod(F.hash("digest", lit(i)), lit(len(CODE_WORDS))) for i in range(3)
    )
    code_words = array(
        *(split(lit(" ".join(CODE_WORDS)), " ")[index] for index in word_indices)
    )
    components_df = (
        texts_df.select("doc_id", words.alias("words"))
        .filter("size(words) > 0")
        .selectExpr("doc_id", f"posexplode({triples_expr}) AS (no, parts)")
        .selectExpr("no", "parts", "sha1(concat_ws(' ', doc_id, no, parts)) AS digest")
        .withColumn(
            "parts", when(col("no") % 2 == 0, col("parts")).otherwise(code_words)
        )
        .withColumn(
            "humps", expr("replace(initcap(array_join(slice(parts, 2, 2), ' ')), ' ')")
        )
        .withColumn("coded", expr("left(base64(unhex(digest)), 26)"))
        .withColumn("plain", expr("translate(coded, '+/', '')"))
    )
    identifier_expr = """elt(no % 11 + 1, array_join(parts, '_'), array_join(parts, '-'), array_join(parts, '/'),
        array_join(parts, ''), upper(array_join(parts, '_')), concat(initcap(parts[0]), humps),
        concat(lower(parts[0]), humps), concat(upper(left(parts[0], 4)), humps), concat('_', array_join(parts, '_')),
        concat(array_join(parts, '_'), no % 100), concat(parts[0], '-', 1990 + no % 41, '-', no % 29, '/', no))"""
    key_expr = """elt(no % 7 + 1, digest, upper(digest), coded, translate(coded, '+/', '-_'),
        plain, upper(plain), lower(plain))"""
    return components_df.selectExpr(
        f"stack(2, {identifier_expr}, false, {key_expr}, true) AS (sample, is_random)"
    )


def _extract_matches(
    text: Column, pattern: SecretPattern, pattern_index: int
) -> Column:
    """Extract a pattern's matches, each with its ``size`` and ``advance`` (code points from the previous end to its own)."""

    def measure_match(match: Column, gap: Column) -> Column:
        return struct(
            length(match).alias("size"), (length(gap) + length(match)).alias("advance")
        )

    def build_match_structs(secrets: Column) -> Column:
        full_matches = (
            regexp_extract_all(text, lit(pattern.pattern), 0)
            if pattern.group
            else secrets
        )
        gaps = F.slice(split(text, pattern.pattern), 1, size(secrets))
        match_structs = zip_with(
            secrets,
            zip_with(full_matches, gaps, measure_match),
            lambda secret, match: struct(
                lit(pattern_index).alias("order"),
                secret.alias("secret"),
                *(match[name].alias(name) for name in ("size", "advance")),
            ),
        )
        return when(size(secrets) > 0, match_structs).otherwise(array())

    return transform(
        array(regexp_extract_all(text, lit(pattern.pattern), pattern.group)),
        build_match_structs,
    )[0]


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    known_patterns: tuple[SecretPattern, ...] = KNOWN_PATTERNS,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for every row of ``documents``, including duplicates and null ids.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the model's score in ``bits``.
    It covers the full match, so an assignment's span starts at the keyword, but ``bits`` scores only the secret.
    Spans of known patterns are leftmost matches and do not overlap within a kind. Kind ``random`` marks every
    long token that reaches ``min_bits``, whether or not a known pattern also matches it. Spans are sorted by
    start, then by pattern order. Null and empty texts have no spans. Other columns are ignored.
    Texts are never truncated, and an empty input produces an empty result.
    """
    patterns = (*known_patterns, LONG_TOKEN_PATTERN)
    secret = col("secret")
    pattern_index = col("order")
    is_random = (col("bits") >= min_bits) & (
        size(array_distinct(_encode_states(secret))) >= MIN_DISTINCT_CHARACTERS
    )
    meets_min_length = (
        length(secret)
        >= lit([pattern.min_length for pattern in patterns])[pattern_index]
    )
    all_matches = concat(
        *(
            _extract_matches(col("text"), pattern, i)
            for i, pattern in enumerate(patterns)
        )
    )
    scored_df = (
        documents.select(doc_key(), valid_utf8_text())
        .select("doc_key", posexplode(all_matches).alias("no", "match"))
        .select("doc_key", "no", "match.*")
        .withColumn("bits", model.bits(secret))
        .withColumn(
            "kept",
            meets_min_length & ((pattern_index < len(known_patterns)) | is_random),
        )
        .drop("secret")
        .distinct()
    )
    offsets_df = scored_df.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("doc_key", "order").orderBy("no")),
    )
    sortable_span = struct(
        (col("end") - col("size")).alias("start"), "order", "end", "bits"
    )
    spans_df = (
        offsets_df.filter("kept")
        .groupBy("doc_key")
        .agg(sort_array(collect_list(sortable_span)).alias("spans"))
    )
    kinds = lit([pattern.kind for pattern in patterns])
    spans = transform(
        coalesce("spans", array()),
        lambda span: struct(
            kinds[span.order].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "bits")),
        ),
    )
    return join_lookup_table(
        documents.select(doc_key()), spans_df, ["doc_key"], "left"
    ).select("doc_key.doc_id", spans.alias("spans"))
