"""Column expressions shared by the operators: ids, text, time buckets, keywords, word lists."""
