"""Spark-native toxic-text classification: profile a labelled corpus, clean and
tokenize text, build TF-IDF features, weight and split classes, train logistic
regression and naive Bayes, evaluate them, and score new posts in batch or as a
stream. Every step is a DataFrame operation that runs on Spark.
"""

__version__ = "0.2.0"
