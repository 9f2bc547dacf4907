"""Jobs that prepare text, web pages and vectors for language-model training.

Each module holds one operator with its own general interface over DataFrames;
`jobs` applies them to a folder of tables.  Nothing else in the library depends
on this package.
"""
