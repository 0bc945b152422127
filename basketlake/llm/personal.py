"""Finds personal data in texts: e-mail addresses, IP addresses, card numbers and telephone numbers.

Strict patterns with checks find the usual forms; what they find always counts. Looser
patterns propose spans in forms that people use to hide or to group such data, as in
``name at example dot com``. Three labelers vote on every proposed span: whether it has
the strict form, whether word lists know its parts, and what the words in front speak of.
Expectation-maximisation estimates how often each labeler is right from how they agree.
The resulting probabilities train a logistic regression over votes and surroundings,
which decides on the spans beyond the strict ones.

Everything runs as DataFrame and SQL functions, so texts never leave the JVM. The votes
are counted before they are modelled: both models are fitted on a table whose size depends
on the number of labelers and kinds, not on the data.

Defined results: null and empty texts hold nothing; rows may repeat and ids may be null;
an empty table gives an empty result; positions are code points, with the end exclusive.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.common import ROW_KEY, with_row_key
from basketlake.session import scratch_dir

KINDS = ["email", "ip", "card", "phone"]
#: The usual forms. Repetitions are possessive and begin at the first character that fits, so time grows with the text's length.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Written out, masked or grouped forms.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]{1,64}+(?:(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]{1,64}+){1,8}+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:(?:[(\[](?:\.|dot)[)\]]|\x20dot\x20)[0-9]{1,3}+){3}",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20._/-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+.])(?:\(0?[0-9]{1,4}\)|0[0-9]{1,5})(?:[\x20./-]{1,2}[0-9]{2,8}){1,5}+(?![0-9])",
}
#: What the parts of real data look like: top-level domains, addresses in public use, card issuers, dialling codes.
KNOWN = {
    "email": r"(?i)(?:\.|\bdot\b[)\]]?\x20?)(?:com|org|net|edu|gov|info|io|de|at|ch|fr|es|it|pt|br|mx|uk|us|eu)$",
    "ip": r"^(?!0|10\D|127\D|255\D|192\D+168\D)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-8]|6[045])",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
#: Words in front that speak of such data, and words that speak of other numbers and names.
CUES = {
    "email": r"mail|contact|write to|kontakt|schreib|contacto|correo|courriel|[ée]cri",
    "ip": r"\bip\b|address|adresse|direcci|host|server|client|login",
    "card": r"card|visa|credit|karte|carte|tarjeta|cart[ãa]o",
    "phone": r"phone|\btel|call|mobil|\bcell|\bfax|whatsapp|ruf|appel|ll[aá]m|m[óo]vil",
}
OTHER_CUES = r"version|release|\border\b|invoice|isbn|\bsku\b|serial|chapter|section|\bid\b|\bno\.|\bnr\.|rechnung|factura|facture"
LABELERS = ["form", "known", "context"]
#: Characters before a span that the context labeler reads.
CONTEXT = 40
#: What a labeler is taken for at first, as that many votes of which four in five are right.
PRIOR_VOTES = 10


def _valid(kind: str, found: Column) -> Column:
    """Checks that every span of a kind has to pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return found.rlike(rf"^{part}(?:[^0-9]+{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _per_kind(make) -> Column:
    out = F.lit(None)
    for kind in KINDS:
        out = F.when(F.col("kind") == KINDS.index(kind), make(kind)).otherwise(out)
    return out


def _pieces(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Matches of ``pattern`` in order, each with the length and the ends of the text in front of it.

    The text behind the last match comes as a piece of its own; a text without matches has no pieces.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    return F.transform(
        F.filter(pieces, lambda piece, at: piece["found"].isNotNull() | (at > 0)),
        lambda piece, at: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.lit(strict).alias("strict"), at.alias("at"),
            F.char_length(piece["gap"]).alias("skipped"), piece["found"].alias("found"),
            F.right(piece["gap"], F.lit(CONTEXT)).alias("before"), F.left(piece["gap"], F.lit(1)).alias("after"),
        ),
    )


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(*ROW_KEY, kind, strict, start, end, found, before, after)`` of all strict and proposed spans.

    Proposed spans that overlap a strict one are left out. Only the spans are shuffled,
    once, and equal rows share theirs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = [_pieces(text, kind, form[kind], form is STRICT) for form in (STRICT, LOOSE) for kind in KINDS]
    pieces = with_row_key(docs, id_col, text_col).select(*ROW_KEY, F.inline(F.concat(*every)))
    row = Window.partitionBy(*ROW_KEY)
    matches = row.partitionBy(*ROW_KEY, "kind", "strict").orderBy("at")
    found = F.coalesce(F.char_length("found"), F.lit(0))
    passed = F.coalesce(F.sum(F.col("skipped") + found).over(matches.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = (
        pieces.repartition(*ROW_KEY).dropDuplicates([*ROW_KEY, "kind", "strict", "at"])
        .withColumns({"start": passed + F.col("skipped"), "after": F.coalesce(F.lead("after").over(matches), F.lit(""))})
        .withColumn("end", F.col("start") + found)
        .where("found IS NOT NULL").where(_per_kind(lambda kind: _valid(kind, F.col("found"))))
    )
    behind = F.max(F.when(F.col("strict"), F.col("end"))).over(row.orderBy("start", "end"))
    ahead = F.min(F.when(F.col("strict"), F.col("start"))).over(row.orderBy(F.desc("start"), F.desc("end")))
    free = F.coalesce(behind <= F.col("start"), F.lit(True)) & F.coalesce(ahead >= F.col("end"), F.lit(True))
    return spans.withColumn("free", free).where("strict OR free").select(
        *ROW_KEY, "kind", "strict", "start", "end", "found", "before", "after"
    )


def with_votes(spans: DataFrame) -> DataFrame:
    """Add the votes of the labelers: 1 for personal data, -1 against it, 0 for no opinion."""
    before = F.lower("before")

    local = (F.col("kind") == KINDS.index("phone")) & ~F.col("found").startswith("+")  # without a dialling code to look up
    known = F.when(local, 0).when(_per_kind(lambda kind: F.col("found").rlike(KNOWN[kind])), 1).otherwise(-1)
    cue = F.when(_per_kind(lambda kind: before.rlike(CUES[kind])), 1).when(before.rlike(OTHER_CUES), -1).otherwise(0)
    return spans.withColumns({
        "form": F.when(F.col("strict"), 1).otherwise(-1),
        "known": known,
        "context": cue,
    })


def estimate_reliabilities(votes: DataFrame, rounds: int = 20) -> Column:
    """Probability that a span is personal data, as an expression over its kind and votes.

    ``votes`` counts the spans (``n``) of every kind and combination of votes. Each round
    weighs the votes by how reliable their labelers seem, and then counts how often each
    labeler agrees with the outcome, until that hardly changes.
    """
    right, share, before = dict.fromkeys(LABELERS, 0.8), dict.fromkeys(KINDS, 0.5), {}
    for step in range(rounds + 1):
        odds = _per_kind(lambda kind: F.lit(share[kind] / (1 - share[kind])))
        for name in LABELERS:
            odds = odds * F.pow(F.lit(right[name] / (1 - right[name])), F.col(name))
        chance = odds / (1 + odds)
        if step == rounds or all(abs(right[name] - before.get(name, 0)) < 0.001 for name in LABELERS):
            return chance
        before = dict(right)
        agrees = {name: F.when(F.col(name) == 1, chance).when(F.col(name) == -1, 1 - chance) for name in LABELERS}
        of_kind = {kind: F.when(F.col("kind") == at, F.col("n")) for at, kind in enumerate(KINDS)}
        sums = votes.agg(
            *(F.sum(F.col("n") * agrees[name]).alias(f"right_{name}") for name in LABELERS),
            *(F.sum(F.when(F.col(name) != 0, F.col("n"))).alias(f"cast_{name}") for name in LABELERS),
            *(F.sum(of_kind[kind] * chance).alias(f"hits_{kind}") for kind in KINDS),
            *(F.sum(of_kind[kind]).alias(f"all_{kind}") for kind in KINDS),
        ).first()
        for name in LABELERS:
            right[name] = ((sums[f"right_{name}"] or 0) + 0.8 * PRIOR_VOTES) / ((sums[f"cast_{name}"] or 0) + PRIOR_VOTES)
        for kind in KINDS:
            share[kind] = ((sums[f"hits_{kind}"] or 0) + 1) / ((sums[f"all_{kind}"] or 0) + 2)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def classify_spans(spans: DataFrame) -> DataFrame:
    """``spans`` that are personal data: the strict ones and those that the trained classifier accepts."""
    touches = {f"touches_{side}": F.col(side).rlike(edge).cast("int") for side, edge in (("before", r"[^\W_]$"), ("after", r"^[^\W_]"))}
    length = {"length": F.least(F.char_length("found"), F.lit(40))}
    kinds = {f"is_{kind}": (F.col("kind") == at).cast("int") for at, kind in enumerate(KINDS)}
    voted = with_votes(spans).withColumns(touches | length | kinds)
    features = [*LABELERS, *touches, *length, *kinds]
    counted = _stored(voted.groupBy("kind", *features).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "span-votes")
    if counted.isEmpty():
        return spans
    chance = estimate_reliabilities(counted)
    outcomes = F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * chance).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - chance)).alias("weight")),
    ))
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(vectors.transform(counted.select(*features, outcomes)))
    return model.transform(vectors.transform(voted)).where("strict OR prediction = 1").select(*spans.columns)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal``, the spans ``(kind, start, end, strict, found)`` of each text by kind and place."""
    spans = classify_spans(_stored(candidate_spans(docs, id_col, text_col), "personal-spans"))
    fields = F.struct("kind", "start", "end", "strict", "found")
    per_row = spans.groupBy(*ROW_KEY).agg(F.array_sort(F.collect_list(fields)).alias("_spans"))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.coalesce("_spans", F.array().cast(per_row.schema["_spans"].dataType)),
        lambda span: span.withField("kind", F.get(kinds, span["kind"])),
    )
    return with_row_key(docs, id_col, text_col).join(per_row, ROW_KEY, "left").withColumn("personal", named).drop(*ROW_KEY, "_spans")
