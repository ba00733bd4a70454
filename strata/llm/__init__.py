"""Operations that prepare text corpora for training language models:
filtering, deduplication, personal-data and license scans, mixing, search,
chat formatting and tokenization, all as Spark jobs."""
