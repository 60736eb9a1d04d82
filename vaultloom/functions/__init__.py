"""Column expressions for paths, Markdown, titles and timestamps. All of them run in the JVM."""

from pyspark.sql import Column

ColumnLike = Column | str
