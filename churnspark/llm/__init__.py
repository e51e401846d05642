"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, or of pages with an integer
``page_id``, a ``url`` and an ``html``. Unless its docstring says otherwise, every operator

* processes texts of any length without truncation, and treats null text as an empty string;
* passes null IDs through, and treats duplicate rows as separate documents;
* returns an empty DataFrame with its usual output schema for empty input;
* accepts extra columns with any name. The ``with_*`` operators pass them through, overwriting any whose name
  matches a column they add. Other operators ignore them.

``jobs`` applies the operators to the tables in a data directory. Nothing else in the library imports this package.
"""
