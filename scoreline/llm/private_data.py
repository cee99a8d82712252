"""Replace personal data in texts by made-up values of the same kind.

Found are mail addresses, telephone numbers, IPv4 addresses, card and account
numbers, and names after a title, with every further mention of such a name in
the same text.  Each distinct value gets one surrogate drawn
from a keyed hash, so all its mentions agree everywhere, and a rerun with the
same key repeats it.  A surrogate keeps the format: separators, letter case,
number of digits, and for names the script, and for first names the gender of
the title.

Surrogates are checked in Spark: none may equal a value that occurs in the
texts, and no two values share one.  Values that lose such a clash draw again;
later draws come from larger ranges, so every value ends up with its own.

A missing text stays missing.  Texts without personal data are passed on
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.plans.common import materialize

_MALE = "Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
_TITLE = rf"(?=[DFHMPSГ])(?<!\p{{L}})(?:(?:{_MALE}|{_FEMALE}|Dr|Prof)\.?\x20)++"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_PHONE = (r"(?<![0-9+])\+[0-9]{1,3}[\x20.-]?\(?[0-9]{1,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,4}(?![0-9])"
          r"|(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9])")
#: Telephone numbers without a country code, as written in France, Germany and Britain, Spain, and the United States.
#: Separators are alike within a number, which keeps dates with a time out.
_PAIRS = "|".join(rf"(?:{mark}[0-9]{{2}}){{4}}" for mark in (r"\x20", r"\.", "-", ""))
_NATIONAL = (r"(?=[(0-9])(?<![0-9])(?<![0-9][.,])(?:"
             rf"0[1-9](?:{_PAIRS})"
             r"|(?=\(?0(?:[\x20()/-]{0,3}[0-9]){8})(?:\(0[1-9][0-9]{1,4}\)\x20?|0[1-9][0-9]{1,4}(?:\x20?[/-]\x20?|\x20))"
             r"(?:[0-9]{2,4}(?:[\x20-][0-9]{2,5}){1,3}|[0-9]{5,8})"
             r"|0[1-9][0-9]{7,10}"
             r"|(?![0-9]{3}\x20[0-9]{3}\x20000)[6-9][0-9]{2}(?:(?:[\x20-][0-9]{2}){3}|(?:[\x20-][0-9]{3}){2}|[0-9]{6})"
             r"|9[0-9]\x20[0-9]{3}(?:\x20[0-9]{2}){2}"
             r"|[0-9]{3}[\x20.][0-9]{3}[\x20.][0-9]{4}"
             r")(?![0-9]|[.,][0-9])")
#: An international account number: after the first group, which can name a bank, groups apart have a digit.
_ACCOUNT = (r"(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
            r"|(?=(?:[\x20-]?[A-Z0-9]){11})[\x20-][A-Z0-9]{4}(?:[\x20-](?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
            r"(?:[\x20-](?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])"
_NUMBER = r"(?<![0-9])(?:[0-9]{13,34}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"
#: A name without the 's behind it; what goes on to an at sign is a mail address.
_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-](?!s(?!\p{L}))[\p{L}\p{M}]++)*+"
_NO_MAIL = r"(?![A-Za-z0-9._%+-]{0,64}+@)"
_INITIAL = r"\p{Lu}\.(?=[\x20-]?\p{Lu})"
_FULL = rf"(?:{_INITIAL}[\x20-]?)*+{_WORD}{_NO_MAIL}"
#: Titles with one or two names and any initials; the titles stay, and each name or initial is a value of its own.
_NAME = rf"{_TITLE}{_FULL}(?:\x20{_FULL})?"
#: Every match holds a digit, an at sign or a title with a name, which is found much faster.
_HINT, _TITLED = "[0-9@]", _TITLE + r"\p{Lu}"
PATTERN = "|".join((_MAIL, _ACCOUNT, _PHONE, _NATIONAL, _ADDRESS, _NUMBER, _NAME))

#: Syllables of made-up names by script, and endings by gender.
_SYLLABLES = {
    "latin": (("ba", "do", "fe", "ga", "jo", "ka", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zu"),
              ("a", "ina", "ela"), ("o", "us", "en")),
    "cyrillic": (("ба", "до", "фе", "га", "жо", "ка", "ли", "мо", "на", "пе", "ри", "со", "та", "ве", "ви", "зу"),
                 ("а", "ина", "ела"), ("ов", "ус", "ен")),
    "greek": (("βα", "δο", "φε", "γα", "ζο", "κα", "λι", "μο", "να", "πε", "ρι", "σο", "τα", "βε", "θι", "ξυ"),
              ("α", "ινα", "ελα"), ("ος", "ης", "ων")),
}


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "mail").when(~value.rlike("[0-9]"), "name")
            .when(value.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "address")
            .when(value.rlike(r"^(?:[A-Z]|[1-9][0-9]{3}.?[0-9]{4})"), "number").otherwise("phone"))


def _byte(digest: Column, k: int) -> Column:
    return F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int")


def _overlay(value: Column, digest: Column) -> Column:
    """The value with its digits and lower-case and upper-case letters replaced, all else in place."""
    digits = F.translate(digest, "abcdef", "012345")
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    at = lambda source, k: F.substring(source, F.pmod(k, F.lit(64)) + 1, F.lit(1))
    return F.array_join(F.transform(F.split(value, ""), lambda c, k: (
        F.when(c.rlike("[0-9]"), at(digits, k)).when(c.rlike("[a-z]"), at(letters, k))
        .when(c.rlike("[A-Z]"), F.upper(at(letters, k))).otherwise(c))), "")


def _name(value: Column, gender: Column, digest: Column, draw: Column) -> Column:
    parts = {}
    for script, (syllables, female, male) in _SYLLABLES.items():
        pick = lambda choices, k: F.element_at(F.lit(list(choices)), _byte(digest, k) % len(choices) + 1)
        more = F.array_join(F.transform(F.sequence(F.lit(1), draw + 2), lambda k: F.element_at(
            F.lit(list(syllables)), F.ascii(F.substring(digest, F.pmod(k, F.lit(50)) + 10, F.lit(1))) % 16 + 1)), "")
        parts[script] = F.concat(more, F.when(gender == "female", pick(female, 0)).when(gender == "male", pick(male, 0))
                                 .otherwise(pick((*female, *male), 0)))
    made = (F.when(value.rlike(r"\p{IsCyrillic}"), parts["cyrillic"]).when(value.rlike(r"\p{IsGreek}"), parts["greek"])
            .otherwise(parts["latin"]))
    return F.when((F.upper(value) == value) & value.rlike(r"^\p{L}{2}"), F.upper(made)).otherwise(F.initcap(made))


def surrogate(value: Column, kind: Column, gender: Column, key: str, draw: Column) -> Column:
    """The ``draw``-th candidate for a value; which one depends on the key, the kind and the value."""
    digest = F.sha2(F.concat_ws("\0", F.lit(key), kind, draw.cast("string"), value), 256)
    # From the sixth draw on, a format with hardly a free value left is made longer.
    tail = F.when(draw > 5, F.concat(F.lit("-"), F.substring(F.translate(digest, "abcdef", "012345"), F.lit(1), draw)))
    local = F.substring_index(value, "@", 1)
    domain = F.concat(F.lit("@example."), F.element_at(F.lit(["com", "net", "org"]), _byte(digest, 31) % 3 + 1))
    number = F.translate(F.substring(digest, F.lit(1), draw + 1), "abcdef", "012345")
    code = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[^0-9])|\+[0-9]|[0-9]?)", 1)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    address = F.concat_ws(".", F.when(draw == 0, 10).otherwise(240 + _byte(digest, 3) % 16),
                          *(_byte(digest, k) for k in range(3)))
    return (
        F.when(kind == "mail", F.concat(_overlay(local, digest), F.when(draw > 0, number).otherwise(""), domain))
        .when(kind == "name", _name(value, gender, digest, draw))
        .when(kind == "address", F.concat(address, F.coalesce(tail, F.lit(""))))
        .otherwise(F.concat(code, _overlay(rest, digest), F.coalesce(tail, F.lit(""))))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` for distinct ``value, kind, gender``: no surrogate twice, none that is itself a value."""
    taken = entities.select(F.col("value").alias("surrogate"), F.lit("").alias("value"))
    waiting, done, draw = entities, None, 0
    while done is None or not waiting.isEmpty():
        drawn = waiting.select(
            surrogate(F.col("value"), F.col("kind"), F.col("gender"), key, F.lit(draw)).alias("surrogate"), "value")
        # An empty string sorts first, so a surrogate that is taken goes to nobody.
        accepted = materialize(taken.unionByName(drawn).groupBy("surrogate").agg(F.min("value").alias("value"))
                               .where("value <> ''"), "surrogates")
        done = accepted if done is None else done.unionByName(accepted)
        taken = taken.unionByName(accepted.select("surrogate", F.lit("").alias("value")))
        waiting = materialize(waiting.join(accepted.select("value"), "value", "left_anti"), "values-without-surrogate")
        draw += 1
    return done


def _names(match: Column) -> Column:
    """The names and initials in a match of ``_NAME``, or in a further mention."""
    return F.regexp_extract_all(F.regexp_replace(match, f"^{_TITLE}", ""), F.lit(f"{_INITIAL}|{_WORD}"), 0)


def _further(text: Column) -> Column:
    """What to add to ``PATTERN`` to find the names behind the text's titles wherever they stand, with initials before them.

    An initial alone is no mention: it may be a word, such as ``I``.
    """
    titled = F.regexp_extract_all(text, F.lit(_NAME), 0)
    names = F.array_distinct(F.filter(F.flatten(F.transform(titled, _names)), lambda name: name.rlike(r"^\p{L}[^.]")))
    pattern = F.concat(F.lit(rf"|(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}])(?:{_INITIAL}[\x20-]?)*+(?:"), F.array_join(names, "|"),
                       F.lit(rf")(?![\p{{L}}\p{{M}}]){_NO_MAIL}"))
    return F.when(text.rlike(_TITLED) & (F.size(names) > 0), pattern).otherwise("")


def pseudonymize(documents: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """The documents with personal data in ``text`` replaced, and how many mentions were, in a new column ``count``."""
    rows = documents.select(F.struct(*(F.col(c) for c in documents.columns if c != count)).alias("row"))
    own = F.col("row")[text]
    found = F.coalesce((own.rlike(_HINT) | own.rlike(_TITLED)) & own.rlike(PATTERN), F.lit(False))
    pattern = F.concat(F.lit(PATTERN), "further")
    values = F.regexp_extract_all(own, pattern, 0)
    between = F.split(own, pattern, -1)
    with_data = rows.where(found).select("row", F.sha2(own, 256).alias("text_key"), _further(own).alias("further"))
    match = F.col("match")
    title = F.regexp_extract(match, f"^(?:({_TITLE})|)", 1)
    mentions = materialize(
        with_data.select("text_key", F.posexplode(values).alias("at", "match")).distinct().withColumn("title", title)
        .withColumn("values", F.when(match.rlike("[0-9@]"), F.array(match)).otherwise(_names(match)))
        .select("text_key", "at", "title", (F.size("values") > 1).alias("full"), F.posexplode("values").alias("k", "value")),
        "mentions")
    # A name alone behind a title is a surname, which has no gender; nor has a first name whose titles disagree.
    first_name = F.when((F.col("k") == 0) & F.col("full"), F.regexp_extract("title", r"^(\p{L}+)", 1))
    female, male = (F.coalesce(F.max(first_name.rlike(f"^({titles})$")), F.lit(False)) for titles in (_FEMALE, _MALE))
    gender = F.when(female & ~male, "female").when(male & ~female, "male").otherwise("any")
    entities = materialize(mentions.groupBy("value").agg(gender.alias("gender")).withColumn("kind", _kind(F.col("value"))),
                           "values")
    replaced = (
        mentions.join(surrogates(entities, key), "value")
        .groupBy("text_key", "at").agg(F.first("title").alias("title"), F.array_join(
            F.sort_array(F.collect_list(F.struct("k", "surrogate")))["surrogate"], " ").alias("made"))
        .groupBy("text_key").agg(F.sort_array(F.collect_list(
            F.struct("at", F.concat("title", "made").alias("made"))))["made"].alias("made")))
    rewritten = F.concat(F.array_join(F.zip_with(F.slice(between, 1, F.size("made")), "made", lambda a, b: F.concat(a, b)), ""),
                         F.element_at(between, -1))
    changed = with_data.join(replaced, "text_key").select(
        F.col("row").withField(text, rewritten).alias("row"), F.size("made").cast("long").alias("n"))
    both = changed.unionByName(rows.where(~found).select("row", F.lit(0).cast("long").alias("n")))
    return both.select("row.*", F.col("n").alias(count))
