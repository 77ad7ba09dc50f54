"""``DataFrame -> DataFrame`` building blocks: preparation, profiling, vocabulary and
TF-IDF, embeddings, feature assembly, exact splits, models, neighbours, metrics
and permutation importance."""
