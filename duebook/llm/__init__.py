"""Text corpus preprocessing for language-model training.

Every operator takes DataFrames and returns a DataFrame. Documents are rows with an integer `doc_id`
and a `text` column; any other columns may have arbitrary names. `queries` applies the operators to
a data directory. The rest of duebook does not depend on this package.
"""
