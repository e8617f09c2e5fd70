"""Text preprocessing for language models: deduplication, filtering, extraction, tokenization and search.

Operators are DataFrame-to-DataFrame functions. Document operators require a ``text`` column and,
if they compare documents, an integer ``doc_id``. Unless documented otherwise, each operator

* returns every input row, including duplicates, and produces empty output for empty input;
* treats null text as an empty string and never truncates long text;
* passes other columns through, except that an output column overwrites an input column of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns that executor's tasks.
"""
