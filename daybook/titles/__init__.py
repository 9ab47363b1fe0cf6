"""Title analysis: terms, TF-IDF vectors, maps, nearest neighbours, clustering and prediction."""
