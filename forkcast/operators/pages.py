"""Web pages to text: visible text, and text without navigation, ads and boilerplate repeated across a host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Entities decoded in page text; '&amp;' goes last so '&amp;lt;' reads as '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]

# Scripts and styles with all they hold, up to their own closing tag or the page's end, and comments.
HIDDEN = r"(?is)<(script|style)\b[^>]*>.*?(?:</\1\b[^>]*>|\z)|<!--.*?-->"
# Tags that stand within a word or between words, not between blocks.
INLINE = r"(?i)</?(?:a|abbr|b|code|em|i|mark|small|span|strong|sub|sup|u)(?=[\s/>])[^>]*>"
# Elements that hold navigation or page furniture rather than content.
FURNITURE = ("nav", "header", "footer", "aside")
# Block-level tags that separate text blocks.
BLOCK_TAGS = "p|div|li|ul|ol|h[1-6]|article|section|table|tr|td|th|blockquote|pre|br|title|main|form"
# Class or id words that mark an advertisement block.
AD_MARKERS = "ad|ads|advert|advertisement|sponsor|sponsored|banner|promo"
AD_TAG = rf"(?is)^<[^>]*\b(class|id)\s*=\s*[\"'][^\"']*\b({AD_MARKERS})\b[^\"']*[\"'][^>]*>"
# Elements that may be cut from a page with all they hold.
CONTAINERS = "|".join((*FURNITURE, "div", "section", "span"))


def decode_entities(col: Column) -> Column:
    out = col
    for ent, ch in ENTITIES:
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def squeeze(col: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(col, r"(?U)\s+", " "), r"^ | $", "")


def strip_tags(html: Column) -> Column:
    """Text without tags, entities decoded and white space squeezed.

    A tag becomes a space, so that neighbouring elements stay apart, but an inline tag leaves nothing.
    """
    no_tags = F.regexp_replace(F.regexp_replace(html, INLINE, ""), r"<[^>]*(>|\z)", " ")
    return squeeze(decode_entities(no_tags))


def raw_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, title, text): scripts, styles and comments removed with their content, then every tag.

    ``title`` is the first title element that is left, NULL if there is none.
    """
    title = r"(?is)<title\b[^>]*>(.*?)</title\b[^>]*>"
    return pages.select("page_id", "url", F.regexp_replace("html", HIDDEN, "").alias("html")).select(
        "page_id", "url", F.when(F.regexp_like("html", F.lit(title)), strip_tags(F.regexp_extract("html", title, 1))).alias("title"),
        strip_tags(F.col("html")).alias("text"))


def without_furniture(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) with navigation and ad elements cut out whole, together with the elements inside them.

    Running sums over the opening and closing tags of each element name give every tag its level, and the next tag
    of that name and level closes it.  An element that is never closed stays.  Repeated rows come back once.
    """
    page = ["page_id", "url", "copy"]
    tags = (pages.select("page_id", "url", "html").distinct().withColumn("copy", F.xxhash64("html")).repartition(*page)
            .select(*page, F.posexplode(F.split("html", rf"(?i)(?=</?(?:{CONTAINERS})(?=[\s/>]))")).alias("pos", "piece"))
            .withColumn("name", F.lower(F.regexp_extract("piece", rf"(?i)^</?({CONTAINERS})(?=[\s/>])", 1)))
            .withColumn("opens", (F.col("name") != "") & ~F.startswith("piece", F.lit("</")))
            .withColumn("unwanted", F.col("opens") & (F.col("name").isin(*FURNITURE) | F.col("piece").rlike(AD_TAG))))
    depth = F.sum(F.when(F.col("opens"), 1).otherwise(-1)).over(Window.partitionBy(*page, "name").orderBy("pos"))
    alike = Window.partitionBy(*page, "name", "level").orderBy("pos")
    cut = (tags.withColumn("level", depth + F.when(F.col("opens"), 0).otherwise(1))
           .withColumn("step", F.when(F.col("unwanted") & ~F.lead("opens").over(alike), 1)
                       .when((F.col("name") != "") & ~F.col("opens") & F.lag("unwanted").over(alike), -1).otherwise(0))
           .withColumn("inside", F.sum("step").over(Window.partitionBy(*page).orderBy("pos")) > 0))
    kept = F.struct("pos", F.when(F.col("inside"), " ").otherwise(F.col("piece")).alias("piece"))
    return cut.groupBy(*page).agg(F.array_sort(F.collect_list(kept)).alias("pieces")).select(
        "page_id", "url", F.array_join("pieces.piece", "").alias("html"))


def cleaned_text(pages: DataFrame, mode: str = "cleaned_or_raw", min_pages: int = 2) -> DataFrame:
    """Page text without navigation, ads and blocks repeated on ``min_pages`` pages of the same host.

    Navigation and ad elements go with all they hold.  ``mode`` is 'raw', 'cleaned', or 'cleaned_or_raw' (raw text where cleaning leaves nothing).
    """
    raw = raw_text(pages)
    if mode == "raw":
        return raw
    body = F.regexp_replace(F.regexp_replace("html", HIDDEN, " "), r"(?is)<head\b[^>]*>.*?</head\s*>", " ")
    blocks = F.split("html", rf"(?i)</?({BLOCK_TAGS})\b[^>]*>")
    exploded = without_furniture(pages.withColumn("html", body)).select("page_id", F.parse_url(F.col("url"), F.lit("HOST")).alias("host"),
                            F.posexplode(blocks).alias("pos", "block"))
    texts = exploded.select("page_id", "host", "pos", strip_tags(F.col("block")).alias("t")).filter(F.col("t") != "")
    repeated = texts.groupBy("host", "t").agg(F.count_distinct("page_id").alias("pages")).filter(
        F.col("pages") >= min_pages)
    kept = texts.join(repeated, ["host", "t"], "left_anti")
    joined = kept.groupBy("page_id").agg(F.array_sort(F.collect_list(F.struct("pos", "t"))).alias("b")).select(
        "page_id", F.array_join(F.transform("b", lambda x: x["t"]), " ").alias("cleaned"))
    out = raw.join(joined, "page_id", "left")
    if mode == "cleaned":
        text = F.coalesce(F.col("cleaned"), F.lit(""))
    else:
        text = F.when(F.coalesce(F.col("cleaned"), F.lit("")) == "", F.col("text")).otherwise(F.col("cleaned"))
    return out.select("page_id", "url", "title", text.alias("text"),
                      (F.coalesce(F.col("cleaned"), F.lit("")) == "").alias("fell_back"))
