"""Word-frequency jobs over text lines.

Query functions take ``(spark, folder)`` and read the ``text_lines`` table
(``file, line_no, line``). The command-line job reads a folder of plain or
bz2 text files and writes ``word<TAB>n`` lines::

    python -m quarry.plans.text <input folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text as T
from quarry.session import build_session, fresh_dir
from quarry.sources.readers import read_lines, read_table
from quarry.sources.reports import read_report, word_count_lines, write_lines

TABLE = "text_lines"

# DuckDB statements over ``text_lines`` that state what the queries return.
_WORDS = r"""
WITH w AS (
  SELECT file, line_no,
         list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS ws
  FROM text_lines)
"""

TOKENIZE_SQL = _WORDS + """
SELECT file, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word
FROM w
"""

WORD_COUNT_SQL = _WORDS + """
SELECT word, count(*) AS n FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word
"""

TOP_WORDS_SQL = WORD_COUNT_SQL.replace("GROUP BY word", "GROUP BY word ORDER BY n DESC, word LIMIT 100")


FILE_WORD_WEIGHTS_SQL = _WORDS + """
, counts AS (SELECT file, word, count(*) AS n FROM (SELECT file, unnest(ws) AS word FROM w) GROUP BY file, word)
SELECT file, word, n, n_files, n * ln((SELECT count(DISTINCT file) FROM text_lines) / n_files) AS weight
FROM counts JOIN (SELECT word, count(*) AS n_files FROM counts GROUP BY word) USING (word)
"""

WORD_COUNT_TEXT_SQL = _WORDS + """
SELECT word || chr(9) || count(*) AS line FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with its line and position."""
    return T.tokenize(_lines(spark, folder))


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return T.word_count(_lines(spark, folder))


def word_count_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the word count report, read back from its files."""
    path = fresh_dir(spark, "word-count-report")
    write_lines(word_count_lines(word_count_report(spark, folder)), path)
    return read_report(spark, path)


def file_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every file's words, weighted by how characteristic they are of it."""
    return T.file_word_weights(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words."""
    return T.top_words(T.word_count(_lines(spark, folder)))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words."""
    return T.approx_distinct_words(_lines(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least 0.1% of all occurrences."""
    return T.frequent_words(_lines(spark, folder), share=0.001)


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Text files in (plain or bz2), ``word<TAB>n`` report out."""
    counts = T.word_count(read_lines(spark, input_path), line_col="value")
    write_lines(word_count_lines(counts), output_path)


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(__doc__)
        return 2
    run_word_count(build_session("word-count"), argv[0], argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
