"""Personal data in texts, found by labelers that vote and a classifier that learns from their votes.

Patterns propose spans of addresses, numbers, accounts, keys and passwords. Three labelers vote on
each: the pattern's own checks (digit counts, checksums), a gazetteer (mail domains, issuer prefixes, calling codes, reserved addresses) and the
words around the span. Expectation-maximisation estimates how reliable each labeler is, without any
labelled span; its posteriors train a naive Bayes classifier on the votes and the span's shape.
Spans that pass their pattern's checks are always kept; the classifier decides on the others.

All texts are searched with DataFrame functions. What is learnt needs only the number of spans per
combination of votes and shape, of which there are a few thousand at most.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.llm.staging import ROW, stage, with_row_keys

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "account", "identity", "secret", "address"]

# Every pattern starts where a run of its characters starts or the last match ended (\G), and never
# gives characters back, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Weaker forms: addresses spelled out, and phone numbers without a country.
SPELLED_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
    r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++"
)
LOCAL_PHONE = r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
# Forms without a base rule: bank accounts (IBAN), social security numbers, keys and passwords, street addresses.
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
IDENTITY = r"(?<![A-Za-z0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![A-Za-z0-9-])"
KEY = (  # published prefixes of access keys, signed web tokens, private key blocks
    r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35}"
    r"|sk[-_](?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]{20,}+|eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)"
    r"|-----BEGIN\x20[A-Z\x20]{0,20}PRIVATE\x20KEY-----[^-]*+-----END\x20[A-Z\x20]{0,20}PRIVATE\x20KEY-----"
)
# The value after a word for a password or key; it has a digit, as plain words may follow too.
PASSWORD = (
    r"(?i)(?<=(?:password|passwd|api[_-]key|apikey|secret|token)[\x22']{0,1}\x20{0,1}[:=]\x20{0,1}[\x22']{0,1})"
    r"(?=[^\s\x22'0-9]{0,40}[0-9])[^\s\x22':=][^\s\x22']{5,}+"
)
ADDRESS = (
    r"(?<![A-Za-z0-9.,-])[0-9]{1,5}\x20(?:[A-Z][a-z]{1,20}\x20){1,3}"
    r"(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Dr|Court|Ct|Terrace|Parkway)(?![A-Za-z])"
)
DIGITS = "[0-9]{2}|[0-9][ -][0-9]"
PATTERNS = [  # kind, pattern, a cheap test that every text with a match passes, strict
    ("email", EMAIL, "@", True), ("ip", IP, DIGITS + "|[0-9][.][0-9]", True), ("card", CARD, DIGITS, True),
    ("phone", PHONE, "[+][0-9]", True), ("email", SPELLED_EMAIL, r"[\[(]at[\])]", False), ("phone", LOCAL_PHONE, DIGITS, False),
    ("account", ACCOUNT, "[A-Z]{2}[0-9]{2}", False), ("identity", IDENTITY, "[0-9]-[0-9]{2}-[0-9]", False),
    ("secret", KEY, "AKIA|gh[opsu]_|xox|AIza|sk[-_]|eyJ|PRIVATE KEY", False),
    ("secret", PASSWORD, "(?i)passw|api_?-?key|secret|token", False), ("address", ADDRESS, "[0-9] [A-Z][a-z]", False),
]

# Gazetteers.
MAIL_ENDINGS = "com org net edu gov io info biz eu de fr es it uk us ch at nl be pl ca au jp br in".split()
# Country calling codes of one or two digits; all others start with 21-29, 35, 37, 38, 42, 50, 59, 67-69, 80, 85-88 or 96-99.
CALLING_CODES = (
    r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|2[1-689][0-9]|3[578][0-9]|42[013]|50[0-9]|59[0-9]|6[7-9][0-9]|8[058][0-9]|9[679][0-9])"
)
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[0-9]|6[0-9]|50|5[6-8])"
RESERVED_ADDRESSES = r"^(?:0|10|127|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])|22[4-9]|2[3-5][0-9])\."
CONTEXT = {  # words that speak for a kind, and words that speak for plain numbers
    "email": "mail email contact write reach kontakt correo courriel",
    "ip": "address host server login client adresse",
    "card": "card visa master mastercard pay credit karte kreditkarte carte tarjeta",
    "phone": "phone telephone telefon call tel mobile fax ring anruf appel llame",
    "account": "account iban bank transfer konto compte cuenta",
    "identity": "ssn social security identity taxpayer",
    "secret": "password passwd key secret token credential",
    "address": "address live lives home deliver ship resident",
}
PLAIN_CONTEXT = "version isbn order invoice serial release section"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _any_word(words: str) -> str:
    return r"(?i)\b(?:" + "|".join(words.split()) + r")s?\b"


def _account_checks(account: Column) -> Column:
    """Whether the check digits of an IBAN are right: letters count 10 to 35, the first four characters come last."""
    plain = F.regexp_replace(account, "\\x20", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    rest = F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), lambda acc, c: (
        acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    return rest == 1


def _luhn(digits: Column) -> Column:
    """Whether a string of up to 19 digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(places, F.lit(0), lambda acc, i: acc + F.when(
        (F.length(digits) - i) % 2 == 1, doubled(F.substr(digits, i, F.lit(1)).cast("int"))
    ).otherwise(F.substr(digits, i, F.lit(1)).cast("int")))
    return total % 10 == 0


def _matches(docs: DataFrame, kind: str, pattern: str, needs: str, strict: bool) -> DataFrame:
    """Every match of one pattern, with the length of the text since the match before and some context."""
    parts = docs.filter(F.col("text").rlike(needs)).select(
        ROW, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("matches"),
        F.split("text", pattern, -1).alias("parts"),
    ).filter(F.size("matches") > 0)
    rows = parts.select(ROW, F.posexplode(F.arrays_zip(
        F.col("matches").alias("match"), F.col("parts").alias("left"),
        F.slice("parts", F.lit(2), F.size("parts")).alias("right"))).alias("i", "m"))
    return rows.filter("m.match is not null").select(
        ROW, F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), "i",
        F.length("m.left").alias("gap"), F.col("m.match").alias("match"),
        F.expr("right(m.left, 24)").alias("left"), F.expr("left(m.right, 12)").alias("right"),
    )


def propose_spans(keyed: DataFrame, text_col: str = "text") -> DataFrame:
    """Candidate spans of texts with row keys, with the labelers' votes (1 for, 0 against, -1 none) and the span's shape.

    Start and end count code points, the end is exclusive. Null texts have no spans.
    """
    docs = keyed.select(ROW, F.col(text_col).alias("text")).filter("text is not null")
    rows = None
    for number, pattern in enumerate(PATTERNS):
        found = _matches(docs, *pattern).withColumn("pattern_no", F.lit(number))
        rows = found if rows is None else rows.unionByName(found)
    order = Window.partitionBy(ROW, "pattern_no").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    digits = F.regexp_replace("match", "[^0-9]", "")
    n_digits, kind = F.length(digits), F.col("kind")
    valid = (
        F.when(kind == "ip", F.col("match").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when((kind == "card") & n_digits.between(12, 19), _luhn(digits))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(kind == "email")
    )
    near = F.concat_ws(" ", "left", "right")
    speaks_for = F.lit(False)
    for name, words in CONTEXT.items():
        speaks_for = speaks_for | ((kind == name) & near.rlike(_any_word(words)))
    vote = lambda c: F.when(c, 1).otherwise(0)
    return rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(order)).select(
        ROW, "kind", (F.col("end") - F.length("match")).alias("start"), "end",
        (F.col("strict") & valid).alias("base"),
        F.when(F.col("strict"), vote(valid)).when(kind == "account", vote(_account_checks(F.col("match"))))
        .when(kind.isin("identity", "secret", "address"), 1).otherwise(-1).alias("by_pattern"),
        F.when(kind == "email", vote(F.lower(F.regexp_extract("match", r"([A-Za-z0-9]+)$", 1)).isin(MAIL_ENDINGS)))
        .when(kind == "ip", vote(~F.col("match").rlike(RESERVED_ADDRESSES)))
        .when(kind == "card", vote(digits.rlike(ISSUERS)))
        .when(F.col("match").startswith("+"), vote(F.col("match").rlike(CALLING_CODES)))
        .otherwise(-1).alias("by_gazetteer"),
        F.when(speaks_for, 1).when(near.rlike(_any_word(PLAIN_CONTEXT)), 0).otherwise(-1).alias("by_context"),
        F.least(F.floor(F.length("match") / 6), F.lit(6)).cast("int").alias("length_class"),
        F.expr("left").rlike(r"(^|\s)$").cast("int").alias("free_left"),
        F.expr("right").rlike(r"^($|[\s.,;:!?])").cast("int").alias("free_right"),
    )


VOTES = ["by_pattern", "by_gazetteer", "by_context"]
SHAPE = ["length_class", "free_left", "free_right"]


def estimate_reliability(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span with these votes is personal data, by expectation-maximisation.

    ``counts`` maps a tuple of votes to the number of spans. Labelers are taken as independent given
    the truth; the start is the share of votes in favour.
    """
    truth = {v: (0.5 + sum(x for x in v if x >= 0)) / (1 + sum(x >= 0 for x in v)) for v in counts}
    for _ in range(rounds):
        weight = {True: 1.0, False: 1.0}
        seen: dict[tuple, float] = defaultdict(lambda: 0.5)
        for votes, n in counts.items():
            for side, p in ((True, truth[votes]), (False, 1 - truth[votes])):
                weight[side] += n * p
                for labeler, vote in enumerate(votes):
                    seen[side, labeler, vote] += n * p
        for votes in counts:
            side_odds = {}
            for side in (True, False):
                side_odds[side] = weight[side]
                for labeler, vote in enumerate(votes):
                    side_odds[side] *= seen[side, labeler, vote] / (weight[side] + 0.5)
            truth[votes] = side_odds[True] / (side_odds[True] + side_odds[False])
    return truth


def train_classifier(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Score of every (kind, votes, shape): naive Bayes, taught by the labelers' estimated truth."""
    scores = {}
    for kind in KINDS:
        own = {k[1:]: n for k, n in counts.items() if k[0] == kind}
        by_votes: dict[tuple, int] = defaultdict(int)
        for features, n in own.items():
            by_votes[features[: len(VOTES)]] += n
        truth = estimate_reliability(by_votes)
        weight = {True: 1.0, False: 1.0}
        seen: dict[tuple, float] = defaultdict(lambda: 0.5)
        for features, n in own.items():
            p = truth[features[: len(VOTES)]]
            for side, share in ((True, p), (False, 1 - p)):
                weight[side] += n * share
                for i, value in enumerate(features):
                    seen[side, i, value] += n * share
        for features in own:
            odds = weight[True] / weight[False]
            for i, value in enumerate(features):
                odds *= (seen[True, i, value] / (weight[True] + 0.5)) / (seen[False, i, value] / (weight[False] + 0.5))
            scores[(kind, *features)] = odds / (1 + odds)
    return scores


def _spans(keyed: DataFrame, text_col: str, threshold: float = 0.5) -> DataFrame:
    """The columns of ``find_personal_data`` for texts with row keys, with the key for the id."""
    spans = stage(propose_spans(keyed, text_col), "spans")
    features = ["kind", *VOTES, *SHAPE]
    # At most 8 kinds x 27 votes x 28 shapes, whatever the corpus.
    counts = {tuple(r[f] for f in features): r["count"] for r in spans.groupBy(features).count().collect()}
    scores = keyed.sparkSession.createDataFrame(
        [(*k, float(s)) for k, s in train_classifier(counts).items()],
        "kind string, " + ", ".join(f"{f} int" for f in VOTES + SHAPE) + ", score double")
    by_start = Window.partitionBy(ROW).orderBy("start", F.desc("base"), F.desc("end"), "kind")
    base_end = F.max(F.when(F.col("base"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_base = F.min(F.when(F.col("base"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    return (
        spans.join(F.broadcast(scores), features)
        .filter(F.col("base") | ((F.col("by_pattern") != 0) & (F.col("score") >= threshold)))
        .dropDuplicates([ROW, "kind", "start", "end"])
        .withColumn("free", (F.coalesce(base_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_base, F.col("end")) >= F.col("end")))
        .filter("base or free").select(ROW, "kind", "start", "end", "base", "score")
    )


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Spans of personal data: doc_id, kind, start, end, base, score.

    ``base`` spans pass all checks of their pattern. The others score at least ``threshold`` and
    overlap no base span. Rows with a null or repeated id have their own spans.
    """
    keyed = with_row_keys(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "texts")
    return _spans(keyed, "text", threshold).join(keyed.select(ROW, "doc_id"), ROW).select(
        "doc_id", "kind", "start", "end", "base", "score")


def spans_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``spans`` of every row: its spans by start, then kind as listed in ``KINDS``; null if it has none."""
    keyed = with_row_keys(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "texts")
    kind_no = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = _spans(keyed, "text").groupBy(ROW).agg(
        F.sort_array(F.collect_list(F.struct("start", kind_no.alias("kind_no"), "end", "kind", "base"))).alias("spans"))
    return keyed.select(ROW, "doc_id").join(found, ROW, "left").drop(ROW)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets, like ``<email>``.

    Where spans overlap, the text they cover is removed once. All other columns stay as they are.
    """
    keyed = with_row_keys(docs, "texts")
    before = Window.partitionBy(ROW).orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        _spans(keyed, text_col)
        .withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
        .filter("end > done").groupBy(ROW)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "done", "kind"))).alias("_cuts"))
    )
    text = F.col(text_col)
    kept = F.transform("_cuts", lambda c: F.concat(
        F.substr(text, c["done"].cast("int") + 1, F.greatest(c["start"] - c["done"], F.lit(0)).cast("int")),
        F.lit("<"), c["kind"], F.lit(">")))
    rest = F.substr(text, F.element_at("_cuts", -1)["end"].cast("int") + 1)
    return keyed.join(cuts, ROW, "left").withColumn(
        text_col, F.when(F.col("_cuts").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    ).select(docs.columns)
