"""Jobs over scraped encyclopedia pages about films.

Input: ``wiki_movies(pos BIGINT, record STRING)``, one scraped info box per
row as JSON text, ``pos`` being its place in the scrape. Every job parses the
text once into a VARIANT and works on keys and values natively.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.functions import json_values as J
from cinecrate.functions import parsers as P
from cinecrate.operators import filters, profile, records
from cinecrate.session import apply_job_conf, new_run_dir
from cinecrate.sources.sinks import stage
from cinecrate.sources.readers import read_table, spread_for_cpu

# Keys whose presence marks a film page: a director key, an IMDb link, and no
# episode count (which marks a TV series).
DIRECTOR_KEYS = ("Director", "Directed by")
REQUIRED_KEYS = ("imdb_link",)
EXCLUDED_KEYS = ("No. of episodes",)

# The 20 alternate-title keys (exact text; McCune–Reischauer has an en dash).
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
)

# Aliased keys per canonical key, highest precedence first. The first alias
# present wins, even with a null value; the canonical key's own value loses
# to every alias.
ALIAS_RULES = (
    ("Writer(s)", ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by")),
    ("Release date", ("Released", "Release Date", "Original release")),
    ("Composer(s)", ("Theme music composer", "Music by")),
    ("Producer(s)", ("Producer", "Produced by")),
    ("Production company(s)", ("Productioncompany ", "Productioncompanies ")),
    ("Country", ("Country of origin",)),
    ("Director", ("Directed by",)),
    ("Distributor", ("Distributed by",)),
    ("Editor(s)", ("Edited by",)),
    ("Running time", ("Length",)),
)

# Output names of the merged keys in the alias listing.
ALIAS_OUTPUT_NAMES = {
    "Writer(s)": "writers", "Release date": "release_date", "Composer(s)": "composers",
    "Producer(s)": "producers", "Production company(s)": "production_company",
    "Country": "country", "Director": "director", "Distributor": "distributor",
    "Editor(s)": "editors", "Running time": "running_time",
}

MONEY_FIELDS = ("Box office", "Budget")


def load_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scraped pages with each record parsed (``v`` null when not a JSON object).

    A scan that arrives in fewer splits than there are task slots is spread
    first, since parsing is the CPU-heavy step of every page job.
    """
    apply_job_conf(spark)
    return records.parse_records(spread_for_cpu(read_table(spark, sf_dir, "wiki_movies")))


def film_filter(v_col: str = "v") -> Column:
    """Film pages: a director key and an IMDb link present, no episode count (presence, not value)."""
    return records.key_filter(DIRECTOR_KEYS, REQUIRED_KEYS, EXCLUDED_KEYS, v_col)


def with_imdb_id(df: DataFrame, v_col: str = "v") -> DataFrame:
    """Add ``imdb_id``: the first tt+7 digits in the link when the link is a string."""
    link = J.string_value(J.get_value(J.col(v_col), "imdb_link"))
    return records.with_column_once(df, "imdb_id", F.expr(P.extract_imdb_id(link)))


def film_pages(pages: DataFrame) -> DataFrame:
    """Film pages (no dedupe) with their IMDb id."""
    return with_imdb_id(pages.filter(film_filter()))


def deduplicated_films(pages: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Film pages, keeping the lowest ``pos`` per IMDb id (null ids one group).

    ``carry`` names the values to keep for each page; they are computed
    before the dedupe, so only they (not whole records) travel through it.
    """
    films = film_pages(pages).select("pos", "imdb_id", *[c.alias(n) for n, c in (carry or {}).items()])
    return records.first_per_key(films, "imdb_id", "pos")


def valid_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Film pages kept after the first-per-IMDb-id dedupe: (pos, imdb_id)."""
    return deduplicated_films(load_pages(spark, sf_dir)).select("pos", "imdb_id")


def field_texts(pages: DataFrame, field: str) -> DataFrame:
    """(pos, text) for parsed records holding a non-null value under ``field``.

    A string passes as it is; a list's elements are joined by one space.
    """
    value = J.present_value(J.get_value("v", field))
    return pages.filter(F.expr(f"{value} IS NOT NULL")).select("pos", F.expr(J.flatten_text(value)).alias("text"))


def parse_box_office(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Box office text to dollars: (pos, raw, box_office)."""
    texts = field_texts(load_pages(spark, sf_dir), "Box office").withColumnRenamed("text", "raw")
    return records.add_money(texts, "raw", "box_office")


def parse_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Budget text to dollars, ignoring citation markers: (pos, raw, budget)."""
    texts = field_texts(load_pages(spark, sf_dir), "Budget").withColumnRenamed("text", "raw")
    return records.add_money(texts, "raw", "budget", strip_citation_marks=True)


def parse_release_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Release date text to a date by the four accepted forms: (pos, raw, release_date)."""
    texts = field_texts(load_pages(spark, sf_dir), "Release date").withColumnRenamed("text", "raw")
    return records.add_release_date(texts, "raw", "release_date")


def parse_running_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running time text to minutes: (pos, raw, minutes); no match gives 0."""
    texts = field_texts(load_pages(spark, sf_dir), "Running time").withColumnRenamed("text", "raw")
    return records.add_minutes(texts, "raw", "minutes")


def _money_texts(pages: DataFrame) -> DataFrame:
    """(pos, field, text) for both money fields from one pass over the records."""
    v = F.col("v")
    items = F.array(*[F.struct(F.lit(f).alias("field"), F.expr(J.present_value(J.get_value("v", f))).alias("value"))
                      for f in MONEY_FIELDS])
    return (pages.filter(v.isNotNull()).select("pos", F.explode(items).alias("s"))
            .filter(F.col("s.value").isNotNull())
            .select("pos", F.col("s.field").alias("field"), F.expr(J.flatten_text("s.value")).alias("text")))


def money_form_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per money field: texts, and how many the scaled, the grouped, and neither form matches."""
    texts = _money_texts(load_pages(spark, sf_dir))
    scaled, grouped = (F.expr(f) for f in P.money_form_flags("text"))
    return (texts.groupBy("field")
            .agg(F.count(F.lit(1)).alias("values"), F.count_if(scaled).alias("scaled"),
                 F.count_if(grouped).alias("grouped"), F.count_if(~scaled & ~grouped).alias("neither")))


def money_unmatched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Money texts matching no accepted form, for review: (pos, field, text)."""
    texts = _money_texts(load_pages(spark, sf_dir))
    return filters.filter_unmatched(texts, "text", [P.MONEY_SCALED, P.MONEY_GROUPED])


def release_date_form_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Texts matching each date form anywhere, those matching none, and all texts."""
    texts = field_texts(load_pages(spark, sf_dir), "Release date")
    flags = [F.expr(f) for f in P.date_form_flags("text")]
    none = ~(flags[0] | flags[1] | flags[2] | flags[3])
    named = [(f"form{i + 1}", f) for i, f in enumerate(flags)] + [("none", none)]
    counts = profile.pattern_coverage(texts, "text", named)
    names = [n for n, _ in named]
    return counts.select(F.explode(F.array(
        *[F.struct(F.lit(n).alias("form"), F.col(n).alias("texts")) for n in names],
        F.struct(F.lit("all").alias("form"), F.col("values").alias("texts")))).alias("s")) \
        .select("s.form", "s.texts")


def running_time_unmatched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running-time texts the duration pattern does not match: (pos, text)."""
    texts = field_texts(load_pages(spark, sf_dir), "Running time")
    return filters.filter_unmatched(texts, "text", [P.DURATION], ignore_case=False)


def unparsed_text_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Free texts that give no amount, date or duration, counted by their shape, to see which forms to accept next.

    (field, status, shape, texts, example). In a shape a run of letters is
    'a', a run of digits '9' and a run of white space one space, so texts that
    differ only in their words and numbers fall together. status is 'invalid'
    if an accepted form was found but stands for no value, else 'unmatched'.
    """
    pages = load_pages(spark, sf_dir).filter("v IS NOT NULL")
    texts = pages.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.expr(J.present_value(J.get_value("v", name))).alias("value"))
        for name in FREE_TEXT_FIELDS]))).filter("value IS NOT NULL").select(
        "field", F.expr(J.flatten_text("value")).alias("text"))
    matched = records.with_column_once(texts, "found", F.expr(
        f"CASE field WHEN 'Box office' THEN {P.money_match(P.collapse_ranges('text'))} "
        f"WHEN 'Budget' THEN {P.money_match(P.strip_citations(P.collapse_ranges('text')))} "
        f"WHEN 'Release date' THEN {P.date_match('text')} END"))
    unmatched = filters.filter_unmatched(texts.filter("field = 'Running time'"), "text", [P.DURATION], ignore_case=False)
    invalid = matched.filter("field <> 'Running time'").filter(F.expr(
        f"if(field = 'Release date', {P.date_value('found')} IS NULL, {P.money_value('found')} IS NULL)"))
    left = invalid.select("field", F.when(F.col("found") == "", "unmatched").otherwise("invalid").alias("status"), "text").union(
        unmatched.select("field", F.lit("unmatched"), "text"))
    shape = F.col("text")
    for run, mark in ((r"\p{L}+", "a"), (r"[0-9]+", "9"), (r"(?U)\s+", " ")):
        shape = F.regexp_replace(shape, run, mark)
    return left.groupBy("field", "status", shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("texts"), F.any_value("text").alias("example"))


def wiki_head(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The first records in scrape order, whatever their validity."""
    return profile.head_rows(read_table(spark, sf_dir, "wiki_movies"), "pos", n)


def parse_failures(pages: DataFrame) -> DataFrame:
    """Records that are not one complete JSON object: (pos, record)."""
    return records.split_parsed(pages)[1].select("pos", "record")


def wiki_parse_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine records that are not a well-formed JSON object.

    Well-formed records are written to a table of pages and the others to a
    quarantine beside it, which is returned as read back.
    """
    run = new_run_dir(spark, "wiki_pages")
    target = f"{run}/quarantine"
    load_pages(spark, sf_dir).filter("v IS NOT NULL").select("pos", "record").write.parquet(f"{run}/pages")
    parse_failures(load_pages(spark, sf_dir)).write.parquet(target)
    return spark.read.parquet(target)


def _parsed_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    pages = load_pages(spark, sf_dir)
    return records.to_key_map(pages.filter(F.col("v").isNotNull()))


def wiki_key_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every top-level key with the records holding it and those with a non-null value."""
    return records.key_profile(_parsed_maps(spark, sf_dir))


def wiki_value_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per key and JSON type, the records holding that key with a value of that type."""
    return records.value_type_profile(_parsed_maps(spark, sf_dir))


def wiki_alt_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alternate titles of film pages as a long table (pos, alt_key, value); no dedupe."""
    films = records.to_key_map(load_pages(spark, sf_dir).filter(film_filter()))
    nested = records.nest_keys(films, ALT_TITLE_KEYS, "alt_titles")
    return nested.select("pos", F.explode("alt_titles").alias("alt_key", "value")) \
        .select("pos", "alt_key", F.expr(J.value_as_text("value")).alias("value"))


def merged_film_records(pages: DataFrame) -> DataFrame:
    """Film pages with alternate titles nested and aliased keys merged (map ``m``)."""
    films = records.to_key_map(pages.filter(film_filter()))
    films = records.nest_keys(films, ALT_TITLE_KEYS, "alt_titles")
    return records.merge_aliases(films, ALIAS_RULES)


def wiki_merge_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Film pages with the aliased keys resolved onto ten canonical names; no dedupe."""
    merged = merged_film_records(load_pages(spark, sf_dir))
    return merged.select("pos", *[
        F.expr(J.value_as_text(f"element_at(m, {J.lit(target)})")).alias(ALIAS_OUTPUT_NAMES[target])
        for target, _ in ALIAS_RULES])


def wiki_cast_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per listed performer of deduplicated film pages: (pos, imdb_id, ord, name)."""
    starring = F.expr(J.present_value(J.get_value("v", "Starring")))
    films = deduplicated_films(load_pages(spark, sf_dir), carry={"starring": starring})
    as_list = F.try_variant_get(F.col("starring"), "$", "array<variant>")
    items = F.when(as_list.isNotNull(), as_list).when(F.col("starring").isNotNull(), F.array("starring"))
    return films.select("pos", "imdb_id", F.posexplode(items).alias("i", "item")).select(
        "pos", "imdb_id", (F.col("i") + 1).cast("int").alias("ord"),
        F.expr(J.value_as_text("item")).alias("name"))


def wiki_language_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language values of deduplicated film pages with page counts; a list is one value."""
    language = F.expr(J.value_as_text(J.get_value("v", "Language")))
    films = deduplicated_films(load_pages(spark, sf_dir), carry={"value": language})
    return films.select("value").filter(F.col("value").isNotNull()) \
        .groupBy("value").agg(F.count(F.lit(1)).alias("pages"))


def wiki_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """IMDb ids held by two or more parsed records, and how many distinct texts they have.

    Texts are compared by their SHA-256 digest, so the shuffle carries 32
    bytes per record rather than the record itself.
    """
    pages = with_imdb_id(load_pages(spark, sf_dir).filter(F.col("v").isNotNull()))
    keyed = pages.filter(F.col("imdb_id").isNotNull()).select(
        "imdb_id", "pos", F.sha2(F.col("record"), 256).alias("digest"))
    return (keyed.groupBy("imdb_id")
            .agg(F.count(F.lit(1)).alias("pages"), F.count_distinct("digest").alias("distinct_texts"),
                 F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
            .filter(F.col("pages") >= 2))


# Free-text fields that are parsed into amounts, dates and durations.
FREE_TEXT_FIELDS = ("Box office", "Budget", "Release date", "Running time")


def wiki_non_string_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values of the free-text fields that are not plain strings, to see what needs flattening before parsing."""
    films = deduplicated_films(load_pages(spark, sf_dir),
                               {name: F.expr(J.get_value("v", name)) for name in FREE_TEXT_FIELDS})
    cells = films.select("pos", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"`{name}`").alias("value")) for name in FREE_TEXT_FIELDS])))
    kind = F.schema_of_variant("value")
    json_type = (F.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
                 .when(kind == "BOOLEAN", "boolean").otherwise("number"))
    return cells.filter(F.col("value").isNotNull() & ~kind.isin("VOID", "STRING")).select(
        "pos", "field", json_type.alias("json_type"), F.to_json("value").alias("value"))


def wiki_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows at each cleaning stage: raw, parsed, films, deduplicated — from one scan."""
    pages = with_imdb_id(load_pages(spark, sf_dir))
    film = film_filter()
    counts = pages.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("v").isNotNull()).alias("parsed"),
        F.count_if(film).alias("films"),
        (F.count_distinct(F.when(film, F.col("imdb_id")))
         + F.coalesce(F.max(F.when(film & F.col("imdb_id").isNull(), 1)), F.lit(0))).alias("deduplicated"))
    names = ["raw", "parsed", "films", "deduplicated"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows")) for n in names])).alias("s")) \
        .select("s.stage", "s.rows")


def wiki_alias_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per canonical key: film pages holding two or more of its names, and those whose values differ.

    Merging keeps one alias per canonical key, so these counts show how much
    the merge discards. Values are compared as text (strings as they are,
    other JSON compact); JSON null and absent names are not values. No dedupe.
    """
    films = load_pages(spark, sf_dir).filter(film_filter())
    items = []
    for target, aliases in ALIAS_RULES:
        names = [*aliases, target]
        held = F.expr(" + ".join(f"CAST({J.has_key('v', n)} AS INT)" for n in names))
        texts = "array(" + ", ".join(J.value_as_text(J.get_value("v", n)) for n in names) + ")"
        distinct = F.expr(f"size(array_distinct(filter({texts}, t -> t IS NOT NULL)))")
        items.append(F.struct(F.lit(ALIAS_OUTPUT_NAMES[target]).alias("target"),
                              (held >= 2).alias("several"), (distinct >= 2).alias("differ")))
    cells = films.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    return cells.groupBy("target").agg(F.count_if("several").alias("pages_with_several"),
                                       F.count_if("differ").alias("conflicting"))


# ---------------------------------------------------------------------------
# The cleaned page table


# A page column is kept when less than this share of the pages lack it.
SPARSE_PERCENT = 90

# Free-text page columns and the typed columns that replace them.
PARSED_COLUMNS = {"Box office": "box_office", "Budget": "budget", "Release date": "release_date",
                  "Running time": "running_time"}


def deduplicated_merged(pages: DataFrame) -> DataFrame:
    """Merged film records, keeping the lowest ``pos`` per IMDb id (null ids one group)."""
    return records.first_per_key(with_imdb_id(merged_film_records(pages)).drop("record", "v"),
                                 "imdb_id", "pos")


def held_columns() -> Column:
    """The columns a merged record holds, each with whether it has a value: an array of (name, filled).

    alt_titles and imdb_id are the derived columns, whatever a page itself
    holds under these names.
    """
    return F.expr("""concat(
        transform(filter(map_entries(m), e -> e.key NOT IN ('alt_titles', 'imdb_id')),
                  e -> struct(e.key AS name, NOT is_variant_null(e.value) AS filled)),
        filter(array(struct('alt_titles' AS name, alt_titles IS NOT NULL AS filled)), e -> e.filled),
        array(struct('imdb_id' AS name, imdb_id IS NOT NULL AS filled)))""")


def column_decisions(cells: DataFrame, pages: int) -> DataFrame:
    """(column_name, nulls, kept) from (name, filled) cells, ``filled`` counting only on the pages that count."""
    nulls = F.lit(pages) - F.count_if("filled")
    return cells.groupBy(F.col("name").alias("column_name")).agg(nulls.alias("nulls")).withColumn(
        "kept", 100 * F.col("nulls") < SPARSE_PERCENT * pages)


def output_names(keys: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each page key; one that differs from an earlier name only in case gets a number."""
    used, names = {t.lower() for t in taken}, {}
    for key in keys:
        name, n = key, 1
        while name.lower() in used:
            n += 1
            name = f"{key}_{n}"
        used.add(name.lower())
        names[key] = name
    return names


def clean_pages(pages: DataFrame) -> DataFrame:
    """Raw pages to one typed row per film.

    Filters film pages, nests alternate titles, merges aliased keys, keeps the
    first page per IMDb id, drops columns at least 90% null, and parses box
    office, budget, release date and running time. The deduplicated records
    are staged as a table in the shared working folder because two jobs read
    them: one aggregation that decides on the columns and the table itself.
    Only kept columns reach the driver; each is on over a tenth of the pages,
    so they are at most ten times as many as an average page holds. Remaining
    JSON values are text: a string as it is, anything else compact JSON.
    """
    merged = stage(deduplicated_merged(pages), "film_pages")
    decisions = column_decisions(merged.select(F.inline(held_columns())), merged.count())
    kept = sorted(r.column_name for r in decisions.filter("kept").collect())
    derived = [c for c in ("imdb_id", "alt_titles") if c in kept]
    typed = [name for key, name in PARSED_COLUMNS.items() if key in kept]
    plain = output_names([c for c in kept if c not in derived and c not in PARSED_COLUMNS], ["pos", *derived, *PARSED_COLUMNS.values()])
    keys = [*plain, *PARSED_COLUMNS]
    values = merged.select("pos", "imdb_id", F.to_json("alt_titles").alias("alt_titles"), *[
        F.expr(J.present_value(f"element_at(m, {J.lit(k)})")).alias(f"_v{i}") for i, k in enumerate(keys)])
    texts = values.select(
        "pos", *derived,
        *[F.expr(J.value_as_text(f"_v{i}")).alias(name) for i, name in enumerate(plain.values())],
        *[F.expr(J.flatten_text(f"_v{len(plain) + i}")).alias(f"_text{i}") for i in range(len(PARSED_COLUMNS))])
    return _add_parsed(texts).drop(*[name for name in PARSED_COLUMNS.values() if name not in typed])


def _add_parsed(df: DataFrame) -> DataFrame:
    """Parse the four free-text columns ``_text0`` to ``_text3`` (box office, budget, date, time).

    The matched amounts and date text are found in one generator step, once
    per row; the values are then computed from those plain columns.
    """
    matched = df.select("*", F.inline(F.array(F.struct(
        F.expr(P.money_match(P.collapse_ranges("_text0"))).alias("_box"),
        F.expr(P.money_match(P.strip_citations(P.collapse_ranges("_text1")))).alias("_budget"),
        F.expr(P.date_match("_text2")).alias("_date")))))
    keep = [F.col(f"`{c}`") for c in df.columns if not c.startswith("_text")]
    return matched.select(*keep,
                          F.expr(P.money_value("_box")).alias("box_office"),
                          F.expr(P.money_value("_budget")).alias("budget"),
                          F.expr(P.date_value("_date")).alias("release_date"),
                          F.expr(P.parse_minutes("_text3")).alias("running_time"))


# Page keys the movies table uses, with their column names there.
PAGE_TEXT_KEYS = {"url": "url", "imdb_link": "imdb_link", "title": "title", "Language": "Language",
                  "Production company(s)": "Production company(s)"}
PAGE_LIST_KEYS = {"Country": "country", "Distributor": "distributor", "Producer(s)": "producers",
                  "Director": "director", "Starring": "starring", "Cinematography": "cinematography",
                  "Editor(s)": "editors", "Writer(s)": "writers", "Composer(s)": "composers",
                  "Based on": "based_on"}
PAGE_PARSED_KEYS = ("Box office", "Budget", "Release date", "Running time")


def merged_value(key: str, v: str = "v") -> str:
    """SQL: the value a key has after alias merging, read straight from the parsed record.

    For a canonical key the first present alias wins (even when null), then
    the key itself; other keys are read as they are. JSON null becomes SQL
    null. This gives what ``merged_film_records`` would hold under the key,
    without building the whole key map.
    """
    aliases = dict(ALIAS_RULES).get(key, ())
    names = [*aliases, key]
    if len(names) == 1:
        return J.present_value(J.get_value(v, key))
    chain = " ".join(f"WHEN {J.has_key(v, n)} THEN {J.get_value(v, n)}" for n in names)
    return J.present_value(f"CASE {chain} END")


def typed_pages(pages: DataFrame, credit: Callable[[str], str] = J.text_list) -> DataFrame:
    """Deduplicated film pages with the columns the movies table uses, typed.

    ``credit`` gives the form of credits and other lists: by default
    ARRAY<STRING>, a string being one element. Money, dates and running time
    are parsed. The schema is fixed, so values are read
    straight from the parsed records (aliases resolved by key presence) and
    typed before the first-page dedupe, which then carries only these
    columns rather than whole records.
    """
    films = film_pages(pages)
    keys = [*PAGE_TEXT_KEYS, *PAGE_LIST_KEYS, *PAGE_PARSED_KEYS]
    values = films.select("pos", "imdb_id", *[F.expr(merged_value(k)).alias(f"_v{i}") for i, k in enumerate(keys)])
    v = {k: f"_v{i}" for i, k in enumerate(keys)}
    typed = values.select(
        "pos", "imdb_id",
        *[F.expr(J.value_as_text(v[k])).alias(name) for k, name in PAGE_TEXT_KEYS.items()],
        *[F.expr(credit(v[k])).alias(name) for k, name in PAGE_LIST_KEYS.items()],
        *[F.expr(J.flatten_text(v[k])).alias(f"_text{i}") for i, k in enumerate(PAGE_PARSED_KEYS)])
    return records.first_per_key(_add_parsed(typed), "imdb_id", "pos")


def clean_wiki(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned page table, one typed row per film."""
    return clean_pages(load_pages(spark, sf_dir))


def wiki_sparse_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which page columns to keep after filtering, alias merging and dedupe: (column_name, nulls, kept).

    Lists every column that a film page holds. ``nulls`` counts the
    deduplicated pages that lack it or hold JSON null, and a column is kept
    when these are less than 90% of them. Column names and their fill flags
    are staged, as the first page per IMDb id is found from the same rows.
    """
    merged = with_imdb_id(merged_film_records(load_pages(spark, sf_dir)))
    films = stage(merged.select("pos", "imdb_id", held_columns().alias("held")), "page_columns")
    first = films.groupBy("imdb_id").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    cells = films.join(first, "pos", "left").select("first", F.inline("held")).select(
        "name", (F.col("filled") & F.col("first")).alias("filled"))
    return column_decisions(cells, first.count())


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB, tables registered as views under their names). DuckDB
# regular expressions are RE2, so white space and digits are spelled out as
# the Unicode classes the Spark patterns use.

_WS = r"[\s\p{Z}\x{85}\x{0B}]"
_DIGIT = r"\p{Nd}"


def _re2(pattern: str) -> str:
    return pattern.replace(r"\s", _WS).replace(r"\d", _DIGIT)


def _path(key: str) -> str:
    return '$."' + key + '"'


def _has(key: str) -> str:
    return f"list_contains(json_keys(record), '{key}')"


def _text(key: str, src: str = "record") -> str:
    p = _path(key)
    return (f"CASE json_type({src}, '{p}') WHEN 'VARCHAR' THEN json_extract_string({src}, '{p}') "
            f"WHEN 'NULL' THEN NULL ELSE json_extract({src}, '{p}')::VARCHAR END")


def _flat(key: str) -> str:
    p = _path(key)
    return (f"CASE json_type(record, '{p}') WHEN 'VARCHAR' THEN json_extract_string(record, '{p}') "
            f"WHEN 'ARRAY' THEN array_to_string(json_extract_string(record, '{p}[*]'), ' ') "
            f"WHEN 'NULL' THEN NULL ELSE json_extract(record, '{p}')::VARCHAR END")


_PARSED = """parsed AS (
  SELECT pos, record FROM wiki_movies
  WHERE coalesce(CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT', false))"""

_IMDB = ("CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN "
         "nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END")

_FILMS = _PARSED + f""",
films AS (
  SELECT pos, record, {_IMDB} AS imdb_id FROM parsed
  WHERE ({_has('Director')} OR {_has('Directed by')}) AND {_has('imdb_link')}
    AND NOT {_has('No. of episodes')}),
kept AS (SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY pos) = 1)"""

WIKI_HEAD_SQL = "SELECT pos, record FROM wiki_movies ORDER BY pos LIMIT 5"

WIKI_PARSE_FAILURES_SQL = f"WITH {_PARSED} SELECT pos, record FROM wiki_movies WHERE pos NOT IN (SELECT pos FROM parsed)"

WIKI_VALID_PAGES_SQL = f"WITH {_FILMS} SELECT pos, imdb_id FROM kept"

WIKI_STAGE_COUNTS_SQL = f"""WITH {_FILMS}
SELECT 'raw' AS stage, count(*)::BIGINT AS rows FROM wiki_movies
UNION ALL SELECT 'parsed', count(*)::BIGINT FROM parsed
UNION ALL SELECT 'films', count(*)::BIGINT FROM films
UNION ALL SELECT 'deduplicated', count(*)::BIGINT FROM kept"""

WIKI_KEY_INVENTORY_SQL = f"""WITH {_PARSED},
k AS (SELECT record, unnest(json_keys(record)) AS key FROM parsed)
SELECT key, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE json_type(record, '$."' || key || '"') <> 'NULL')::BIGINT AS non_null
FROM k GROUP BY key"""

WIKI_VALUE_TYPES_SQL = f"""WITH {_PARSED},
k AS (SELECT record, unnest(json_keys(record)) AS key FROM parsed),
t AS (SELECT key, json_type(record, '$."' || key || '"') AS t FROM k)
SELECT key, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*)::BIGINT AS pages
FROM t GROUP BY ALL"""

WIKI_ALT_TITLES_SQL = f"""WITH {_FILMS},
alt(alt_key) AS (VALUES {", ".join("('" + k + "')" for k in ALT_TITLE_KEYS)})
SELECT pos, alt_key,
  CASE json_type(record, '$."' || alt_key || '"') WHEN 'VARCHAR' THEN json_extract_string(record, '$."' || alt_key || '"')
       WHEN 'NULL' THEN NULL ELSE json_extract(record, '$."' || alt_key || '"')::VARCHAR END AS value
FROM films JOIN alt ON list_contains(json_keys(record), alt_key)"""


def _merged(target: str, aliases) -> str:
    order = [*aliases, target]
    cases = " ".join(f"WHEN {_has(k)} THEN {_text(k)}" for k in order)
    return f"CASE {cases} END"


WIKI_MERGE_ALIASES_SQL = f"WITH {_FILMS} SELECT pos, " + ", ".join(
    f"{_merged(t, a)} AS {ALIAS_OUTPUT_NAMES[t]}" for t, a in ALIAS_RULES) + " FROM films"

WIKI_CAST_MEMBERS_SQL = f"""WITH {_FILMS},
lists AS (
  SELECT pos, imdb_id, CASE
           WHEN json_type(record, '$.Starring') IS NULL OR json_type(record, '$.Starring') = 'NULL' THEN NULL
           WHEN json_type(record, '$.Starring') = 'ARRAY' THEN json_extract(record, '$.Starring[*]')
           ELSE [json_extract(record, '$.Starring')] END AS items
  FROM kept),
items AS (SELECT pos, imdb_id, unnest(range(1, len(items) + 1)) AS ord, unnest(items) AS item FROM lists)
SELECT pos, imdb_id, ord::INT AS ord,
  CASE json_type(item) WHEN 'VARCHAR' THEN json_extract_string(item, '$') WHEN 'NULL' THEN NULL
       ELSE item::VARCHAR END AS name
FROM items"""

WIKI_LANGUAGE_COUNTS_SQL = f"""WITH {_FILMS}
SELECT value, count(*)::BIGINT AS pages FROM (SELECT {_text('Language')} AS value FROM kept)
WHERE value IS NOT NULL GROUP BY value"""

WIKI_NEAR_DUPLICATES_SQL = f"""WITH {_PARSED},
ids AS (SELECT pos, record, {_IMDB} AS imdb_id FROM parsed)
SELECT imdb_id, count(*)::BIGINT AS pages, count(DISTINCT record)::BIGINT AS distinct_texts,
       min(pos) AS first_pos, max(pos) AS last_pos
FROM ids WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) >= 2"""


def _field_texts(field: str) -> str:
    return f"""WITH {_PARSED},
texts AS (SELECT pos, {_flat(field)} AS text FROM parsed
          WHERE json_type(record, '{_path(field)}') IS NOT NULL
            AND json_type(record, '{_path(field)}') <> 'NULL')"""


_DATE_ALT = "(" + "|".join(_re2(f) for f in P.DATE_FORMS) + ")"


def _date_of(m: str) -> str:
    f1, f2, f3, f4 = (_re2(f) for f in P.DATE_FORMS)
    spaced = f"regexp_replace({m}, '{_WS}', ' ', 'g')"
    return f"""CASE WHEN regexp_full_match({m}, '{f1}') THEN CAST(try_strptime({spaced}, '%B %d, %Y') AS DATE)
  WHEN regexp_full_match({m}, '{f2}') THEN CAST(try_strptime(substr({m}, 1, 4) || '-' || substr({m}, 6, 2)
       || '-' || substr({m}, 9, 2), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({m}, '{f3}') THEN CAST(try_strptime('1 ' || {spaced}, '%d %B %Y') AS DATE)
  WHEN regexp_full_match({m}, '{f4}') THEN CAST(try_strptime({m} || '-01-01', '%Y-%m-%d') AS DATE) END"""


PARSE_RELEASE_DATE_SQL = _field_texts("Release date") + f"""
SELECT pos, text AS raw, {_date_of(f"regexp_extract(text, '{_DATE_ALT}', 1)")} AS release_date FROM texts"""

RELEASE_DATE_FORM_COVERAGE_SQL = _field_texts("Release date") + "\n" + " UNION ALL ".join(
    [f"SELECT 'form{i + 1}' AS form, count(*) FILTER (WHERE regexp_matches(text, '{_re2(f)}'))::BIGINT AS texts "
     f"FROM texts" for i, f in enumerate(P.DATE_FORMS)]
    + ["SELECT 'none', count(*) FILTER (WHERE NOT (" + " OR ".join(
        f"regexp_matches(text, '{_re2(f)}')" for f in P.DATE_FORMS) + "))::BIGINT FROM texts",
       "SELECT 'all', count(*)::BIGINT FROM texts"])

_DUR = _re2(P.DURATION)


def _dur_group(i: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract(text, '{_DUR}', {i}), '') AS DOUBLE), 0)"


PARSE_RUNNING_TIME_SQL = _field_texts("Running time") + f"""
SELECT pos, text AS raw,
  CASE WHEN {_dur_group(3)} <> 0 THEN {_dur_group(3)} ELSE {_dur_group(1)} * 60 + {_dur_group(2)} END AS minutes
FROM texts"""

RUNNING_TIME_UNMATCHED_SQL = _field_texts("Running time") + f"""
SELECT pos, text FROM texts WHERE NOT regexp_matches(text, '{_DUR}')"""


def _alias_conflicts_sql(target: str, aliases) -> str:
    names = [*aliases, target]
    held = " + ".join(f"{_has(n)}::INT" for n in names)
    texts = ", ".join(_text(n) for n in names)
    return (f"SELECT '{ALIAS_OUTPUT_NAMES[target]}' AS target, "
            f"count(*) FILTER (WHERE {held} >= 2)::BIGINT AS pages_with_several, "
            f"count(*) FILTER (WHERE len(list_distinct(list_filter([{texts}], lambda x: x IS NOT NULL))) >= 2)::BIGINT "
            f"AS conflicting FROM films")


WIKI_ALIAS_CONFLICTS_SQL = f"WITH {_FILMS} " + " UNION ALL ".join(
    _alias_conflicts_sql(t, a) for t, a in ALIAS_RULES)
