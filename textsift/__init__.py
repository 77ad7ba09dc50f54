"""textsift: labelled-text classification on Spark.

Load labelled corpora, profile and clean them, build message signals, n-gram
counts, TF-IDF and embeddings, make exact reproducible splits, train and compare
MLlib classifiers, explain the best one with permutation importance, save it as a
bundle, and score tables and streams with it.

Subpackages:

* ``functions``  - ``Column -> Column`` expressions (cleaning, signals).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``sources``    - table and CSV readers, bundle persistence.
* ``plans``      - end-to-end jobs (news, feature grid, phishing).
* ``streaming``  - Structured Streaming scoring of submitted messages.
"""

__version__ = "0.1.0"
