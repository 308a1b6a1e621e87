"""Jobs that turn raw web text into training data for language models.

One module per job: mixing sources, chat rendering, language identification,
main-text extraction, quality rules, line de-duplication, near-duplicate
search over vectors and texts, tokenization, and repeated passages.  Each
module holds a general operator over DataFrames and one job function that
takes a session and a folder of tables.
"""
