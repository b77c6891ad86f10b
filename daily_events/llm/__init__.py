"""Operations on text corpora: cleaning, deduplication, mixing, tokens, archives, scoring."""
