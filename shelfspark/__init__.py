"""Operations analytics for a public library system, built on Apache Spark."""
