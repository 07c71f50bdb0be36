"""Personal data replaced by consistent surrogates, in Spark SQL functions.

Detected entities get replacements that depend on a secret key: of the same
type, format, script and, for names, gender.  The same entity gets the same
surrogate in every document, however it is punctuated, and a corpus-wide check
keeps different entities apart: a surrogate that another entity has, or that is
itself an entity of the corpus, is drawn again.  First names and surnames get
surrogates of their own, so "Mr John Smith", "Mr Smith" and, in a text that has
one of them, a later "John Smith" or "Smith" stay the same person.  Every pattern
can only begin where a word does, so that the time grows with the text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table
from ledgerlens.session import materialize

# Titles that announce a name, by the gender that they tell.
TITLES = {
    "male": ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "г-н"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа"),
    "any": ("Dr", "Prof"),
}
# First names to draw from; the rest of a name is made of syllables.
FIRST_NAMES = {
    "male": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karim Leon Marco Nils Oscar Paul".split(),
    "female": "Ada Berta Clara Diana Emma Flora Greta Hanna Irina Julia Karin Laura Maria Nora Olga Paula".split(),
    "any": "Alex Ariel Charlie Dana Eden Francis Jamie Jules Kim Lou Luca Noa Robin Sasha Toni Yael".split(),
}
# Sixteen syllables, one for each hexadecimal digit.
SYLLABLES = "ba de fi go ka le mi no pa re si to va we zi lo".split()
LATIN, CYRILLIC = "abdefgiklmnoprstvwz", "абдефгиклмнопрствуз"
# Draws after which numbers may get longer, as a short format can run out of them.
SAME_LENGTH_DRAWS = 8
# Draws after which first names get further syllables.
LISTED_NAME_DRAWS = 4

_ALL_TITLES = "|".join(t for names in TITLES.values() for t in names)
# Letters with hyphens and apostrophes between them, but without a final 's.
_JOINT = r"(?:-|['’](?!s(?![\p{L}\p{N}])))"
_WORD = rf"\p{{Lu}}[\p{{L}}\p{{M}}]*+(?:{_JOINT}[\p{{L}}\p{{M}}]++)*+"
_PART = rf"(?:\p{{Lu}}\.|{_WORD})"
NAME = rf"(?<![\p{{L}}\p{{N}}])(?:{_ALL_TITLES})\.?(?: {_PART}){{0,3}} {_WORD}"
# A word, or what stands between words.
TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}]++(?:{_JOINT}[\p{{L}}\p{{M}}\p{{N}}]++)*+|[^\p{{L}}\p{{M}}\p{{N}}]++"
INITIAL = r"^\p{Lu}\.$"
# Detected types, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,64}(?![\p{L}\p{N}])",
    "access key": r"(?<![\p{L}\p{N}])A[KS]IA[0-9A-Z]{16}(?![\p{L}\p{N}])",
    "address": r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{N}]|\.\d)",
    "long address": r"(?<![\p{L}\p{N}:])(?=[a-fA-F:]{0,30}\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
                    r"|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])",
    # After a country code digits stand in groups of any size, the last one of two or more.
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){6,25}(?<=\d\d)"
             r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}"
             r"|\(0\d{1,4}\) ?\d{2,5}(?:[ .-]?\d{2,5}){1,3}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|(?<!\d)\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "number": r"(?<!\d)(?:(?:\d{4}[ -]?){3}\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}|\d{3}-\d{2}-\d{4})(?!\d)",
    "name": NAME,
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What a text with any entity has; cheaper to look for than the entities.
HINT = (rf"@|\+\d|\d{{3}}|\(0\d|\d\.\d+\.\d|[0-9a-fA-F]{{32}}|A[KS]IA[0-9A-Z]{{16}}|[0-9a-fA-F]:[0-9a-fA-F:]"
        rf"|(?:{_ALL_TITLES})\.? \p{{Lu}}")


def _kind(value: Column) -> Column:
    kind = F.lit("name")
    for name in reversed([k for k in PATTERNS if k != "name"]):
        kind = F.when(value.rlike(rf"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _canonical(kind: Column, value: Column) -> Column:
    """What all spellings of an entity share."""
    return F.when(kind.isin("phone", "number"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def _gender(value: Column) -> Column:
    title = F.regexp_extract(value, r"^([^ .]+)", 1)
    return F.when(title.isin(*TITLES["male"]), "male").when(title.isin(*TITLES["female"]), "female").otherwise("any")


def _drawn(key: str, attempt: int) -> Column:
    """The canonical surrogate of an entity row (kind, entity, gender)."""
    draw = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "entity", "gender", F.lit(str(attempt))), 256)
    digit = lambda at: F.conv(F.substring(draw, at, 4), 16, 10).cast("int")
    digits = F.concat(*[(digit(4 * i + 1) % 10).cast("string") for i in range(16)],
                      F.translate(F.substring(F.reverse(draw), 1, 24), "abcdef", "170395"))
    octets = F.concat_ws(".", *[(digit(4 * i + 1) % 254 + 1).cast("string") for i in range(4)])
    syllable = lambda at: F.element_at(F.array(*map(F.lit, SYLLABLES)), F.conv(F.substring(draw, at, 1), 16, 10).cast("int") + 1)
    # Names grow with each draw, so that there are always enough.
    made = F.initcap(F.concat(*[syllable(i) for i in range(5, min(10 + attempt, 60))]))
    first = F.lit(None).cast("string")
    for gender, names in FIRST_NAMES.items():
        first = F.when(F.col("gender") == gender,
                       F.element_at(F.array(*map(F.lit, names)), digit(1) % len(names) + 1)).otherwise(first)
    further = [syllable(i) for i in range(5, min(5 + max(0, attempt - LISTED_NAME_DRAWS), 60))]
    whole = F.when(F.col("kind") == "first name", F.concat(first, *further)).otherwise(made)
    cyrillic = F.translate(whole, LATIN + LATIN.upper() + "hujcyxHUJCYX",
                           CYRILLIC + CYRILLIC.upper() + "хужцыкХУЖЦЫК")
    letters = F.translate(F.substring(draw, 1, 12), "0123456789", "ghjkmnprst")
    longer = max(0, attempt - SAME_LENGTH_DRAWS)
    return (F.when(F.col("kind").isin("phone", "number"), digits.substr(F.lit(1), F.length("entity") + longer))
            .when(F.col("kind") == "address", octets)
            .when(F.col("kind") == "long address", F.concat_ws(":", F.lit("2001:db8"), *[draw.substr(4 * i + 1, 4) for i in range(6)]))
            .when(F.col("kind") == "access key", F.concat(F.upper(F.col("entity").substr(1, 4)), F.upper(draw.substr(1, 16))))
            .when(F.col("kind") == "secret", draw.substr(F.lit(1), F.length("entity")))
            .when(F.col("kind") == "email", F.concat(letters, F.lit("@example."), F.regexp_extract("entity", r"([^.]+)$", 1)))
            .when(F.col("entity").rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(whole))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Adds ``surrogate`` to distinct rows of kind, entity, gender.

    No two entities of a kind share one, and none is an entity of the corpus.
    A name borne by men and by women is two entities.  Entities that lose a draw
    draw again until none is left.
    """
    entities = materialize(entities, "entities")
    claim = lambda rows, drawn, rank: rows.select(
        "kind", F.lower(drawn).alias("drawn"), F.lit(rank).alias("rank"), "entity", "gender")
    waiting, settled, attempt = entities, None, 0
    while settled is None or not waiting.isEmpty():
        drawn = waiting.withColumn("surrogate", _drawn(key, attempt))
        claims = claim(drawn, "surrogate", 2).union(claim(entities, "entity", 0))
        if settled is not None:
            claims = claims.union(claim(settled, "surrogate", 1))
        winners = (claims.groupBy("kind", "drawn").agg(F.min(F.struct("rank", "entity", "gender")).alias("w"))
                   .where("w.rank = 2").select("kind", "w.entity", "w.gender", F.lit(True).alias("won")))
        result = materialize(drawn.join(winners, ["kind", "entity", "gender"], "left"), "surrogates")
        won = result.where("won").drop("won")
        settled = won if settled is None else settled.union(won)
        waiting, attempt = result.where("won is null").select(*entities.columns), attempt + 1
    return settled


def _in_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate, set the way the entity was written."""
    def next_digit(char: Column, at: Column) -> Column:
        before = F.length(F.regexp_replace(value.substr(F.lit(1), at + 1), r"\D", ""))
        return F.when(char.rlike(r"\d"), surrogate.substr(before, F.lit(1))).otherwise(char)

    upper = (F.upper(value) == value) & (F.lower(value) != value) & (F.length(value) > 1) & kind.isin("secret", "name", "first name", "long address")
    return (F.when(kind.isin("phone", "number"),
                   F.concat(F.array_join(F.transform(F.split(value, ""), next_digit), ""),
                            surrogate.substr(F.length(F.regexp_replace(value, r"\D", "")) + 1, F.lit(40))))
            .when(value.rlike(INITIAL), F.concat(surrogate.substr(1, 1), F.lit(".")))
            .when(upper, F.upper(surrogate)).otherwise(surrogate))


def _with_repeats(piece: Column, words: Column) -> Column:
    """Text between entities, with new names for the capitalised ``words`` in it."""
    def renamed(token: Column) -> Column:
        known = F.get(F.filter(words, lambda w: w["word"] == F.lower(token)), F.lit(0))
        return F.when(F.lower(token) != token, F.coalesce(known["new"], token)).otherwise(token)

    tokens = F.regexp_extract_all(piece, F.lit(TOKEN), F.lit(0))
    return F.when(F.size(words) > 0, F.array_join(F.transform(tokens, renamed), "")).otherwise(piece)


def _parts(values: DataFrame) -> DataFrame:
    """What gets a surrogate of its own in each value: value, at, old, kind, entity, gender.

    A titled name has its first names, with the gender that the title tells, and its
    surname; where the title tells none, the name's own gender elsewhere counts, if
    it has just one.  Any other value is one part.
    """
    words = F.split("value", " ")
    named = values.withColumn("whole", _kind(F.col("value"))).select("value", "whole", F.posexplode(
        F.when(F.col("whole") == "name", F.slice(words, F.lit(2), F.size(words) - 1)).otherwise(F.array("value"))).alias("at", "old"))
    kind = F.when((F.col("whole") == "name") & (F.col("at") < F.size(words) - 2), "first name").otherwise(F.col("whole"))
    parts = named.withColumn("kind", kind).select("value", "at", "old", "kind", _canonical(F.col("kind"), F.col("old")).alias("entity"),
                                                  F.when(F.col("kind") == "first name", _gender(F.col("value"))).otherwise("any").alias("gender"))
    parts = materialize(parts, "name-parts")
    borne = (parts.where("kind = 'first name' and gender <> 'any'").groupBy("kind", "entity")
             .agg(F.min("gender").alias("one"), F.max("gender").alias("other")).where("one = other").drop("other"))
    return parts.join(borne, ["kind", "entity"], "left").withColumn(
        "gender", F.when(F.col("gender") == "any", F.coalesce("one", "gender")).otherwise(F.col("gender"))).drop("one")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Documents with every detected entity in ``text`` replaced.

    All rows and columns stay; null and empty texts, and texts without personal
    data, are unchanged.  The same key gives the same surrogates again.  Texts are
    read whole, in time that grows with their length, very long words included.
    """
    text, columns = F.col("text"), docs.columns
    hinted = docs.where(text.rlike(HINT)).select(
        F.struct("*").alias("_row"), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("_values"))
    # Copies of a text have row numbers of their own, so none makes a hot group.
    found = materialize(hinted.where(F.size("_values") > 0).withColumn("_at", F.monotonically_increasing_id()), "found")
    mentions = found.select("_at", F.explode(F.array_distinct("_values")).alias("value"))
    parts = materialize(_parts(mentions.select("value").distinct()), "parts")
    surrogates = distinct_surrogates(parts.select("kind", "entity", "gender").distinct(), key)
    renamed = parts.join(surrogates, ["kind", "entity", "gender"]).withColumn(
        "new", _in_format(F.col("kind"), F.col("old"), F.col("surrogate")))
    is_name = F.col("kind").isin("name", "first name")
    known = F.when(is_name & ~F.col("old").rlike(INITIAL),
                   F.struct(F.col("entity").alias("word"), (F.col("kind") != "name").cast("int").alias("order"), F.col("surrogate").alias("new")))
    replaced = renamed.groupBy("value").agg(
        F.max(is_name).alias("named"), F.array_sort(F.collect_list(F.struct("at", "new")))["new"].alias("new"),
        F.collect_list(known).alias("words")).select(
        "value", F.concat_ws(" ", F.when(F.col("named"), F.regexp_extract("value", r"^(\S+)", 1)), "new").alias("new"), "words")
    by_row = (mentions.join(replaced, "value").groupBy("_at")
              .agg(F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias("_new"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("_words")))
    pieces = F.split("_row.text", ENTITY, -1)
    between = lambda i: _with_repeats(F.get(pieces, i), F.col("_words"))
    rebuilt = F.concat(between(F.lit(0)), F.array_join(F.transform(
        "_values", lambda v, i: F.concat(F.element_at("_new", v), between(i + 1))), ""))
    private = found.join(by_row, "_at").withColumn("_text", rebuilt).select(
        *[F.col("_text").alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in columns])
    has_none = text.isNull() | ~text.rlike(HINT) | ~text.rlike(ENTITY)
    return docs.where(has_none).unionByName(private)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data."""
    return pseudonymise(read_table(spark, data_dir, "documents"), key)
