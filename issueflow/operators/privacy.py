"""Names of anonymised people that are left in exported text.

Very many terms are searched in very many texts without comparing each with each. A
term only counts where no letter or digit touches it, so each run of letters and
digits in it is a whole run of the text. Texts and terms are joined on one run of each
term, the one that fewest terms share: not the domain of an address, but what comes
before it. Only terms that meet a text there are looked for in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.session import cut_lineage
from issueflow.sources.state import strip

_LETTER = r"\p{L}\p{Nd}"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_VALUE = rf"{_STRING}\s*+:|({_STRING})"  # in JSON text: a member's name, or else a value


def anonymised_terms(resolved_refs: DataFrame, placeholder: str) -> DataFrame:
    """term: account ids, names and email addresses of users whom references turn into the placeholder, in lower case."""
    hidden = resolved_refs.where(~F.col("u.empty") & ~F.col("u.bare") & (F.col("identity") == placeholder))
    terms = hidden.select(F.explode(F.array("u.account_id", "u.name", "u.email")).alias("term"))
    return terms.select(F.lower(strip(F.col("term"))).alias("term")).where("term <> ''").distinct()


def string_values(json_text: Column) -> Column:
    """All string values in JSON text, at any depth, decoded."""
    found = F.filter(F.regexp_extract_all(json_text, F.lit(_STRING_VALUE), F.lit(1)), lambda s: s != "")
    return F.transform(found, lambda s: F.get_json_object(F.concat(F.lit("["), s, F.lit("]")), "$[0]"))


def _texts(df: DataFrame, item: str, places: dict[str, Column]) -> DataFrame:
    groups = F.array(*[F.struct(F.lit(place).alias("place"), texts.alias("texts")) for place, texts in places.items()])
    return df.select(F.col(item).alias("item"), F.explode(groups).alias("g")).select("item", "g.place", "g.texts").where(F.exists("texts", lambda t: t != ""))


def exported_texts(records: DataFrame) -> DataFrame:
    """item (issue key), place and texts, an array, of all free text in issue records; user columns are none."""
    changes = F.flatten(F.transform("history", lambda h: h["items"]))
    return _texts(
        records,
        "key",
        {
            "summary": F.array("summary"),
            "description": F.array("description"),
            "comment": F.transform("comments", lambda c: c["body"]),
            "attachment": F.flatten(F.transform("attachments", lambda a: F.array(a["name"], a["description"]))),
            "history": F.flatten(F.transform(changes, lambda i: F.array(i["from"], i["fromString"], i["to"], i["toString"]))),
            "custom": F.flatten(F.transform("custom", lambda c: string_values(c["value_json"]))),
        },
    )


def project_texts(projects: DataFrame) -> DataFrame:
    """item (project key), place and texts, an array, of all strings in project documents (key, doc)."""
    return _texts(projects, "key", {"project": string_values(F.col("doc"))})


def _matches(texts: Column, pattern: str) -> Column:
    """What a pattern's group finds in an array of texts, each once."""
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.regexp_extract_all(t, F.lit(pattern), F.lit(1)))))


def _runs(texts: Column) -> Column:
    return _matches(texts, f"([{_LETTER}]+)")


def _signs(texts: Column) -> Column:
    return _matches(texts, rf"([^{_LETTER}\s])")


def _holds(text: Column, term: Column) -> Column:
    """Whether a text has a term that no letter or digit touches."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.rlike(text, F.concat(F.lit(f"(?<![{_LETTER}])"), quoted, F.lit(f"(?![{_LETTER}])")))


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """item, place and term, once each, for every term that a text of the item and place holds.

    texts: item, place and text, or texts, an array: what a place says again and again
    is then looked up once. terms: distinct term, in lower case, without outer white
    space. Case is ignored. A term must not touch a letter or digit of any script. Terms
    without any are joined on their first sign.
    """
    said = F.col("texts") if "texts" in texts.columns else F.array("text")
    lowered = F.transform(F.filter(said, lambda t: t != ""), F.lower)
    texts = cut_lineage(texts.select(F.monotonically_increasing_id().alias("id"), "item", "place", lowered.alias("texts")), "texts")
    runs = cut_lineage(terms.select("term", F.explode_outer(_runs(F.array("term"))).alias("run")), "term-runs")
    shared = runs.where("run is not null").groupBy("run").agg(F.count(F.lit(1)).alias("terms"))
    rarest = F.min_by("run", F.struct("terms", -F.length("run"), "run"))
    keys = runs.join(shared, "run").groupBy("term").agg(rarest.alias("run"))
    met = texts.select("id", F.explode(_runs(F.col("texts"))).alias("run")).join(keys, "run").select("id", "term")
    signs = runs.where("run is null").select("term", F.substring("term", 1, 1).alias("sign"))
    if not signs.isEmpty():
        met = met.union(texts.select("id", F.explode(_signs(F.col("texts"))).alias("sign")).join(signs, "sign").select("id", "term"))
    wanted = met.groupBy("id").agg(F.collect_set("term").alias("terms"))
    held = F.filter("terms", lambda term: F.exists("texts", lambda text: _holds(text, term)))
    found = texts.join(wanted, "id").select("item", "place", F.explode(held).alias("term"))
    return found.distinct()
