"""Operators that prepare a text corpus for training a language model.

Each module below implements one operator; ``queries`` applies them to a directory of tables,
and ``commands`` runs them as jobs on arbitrary tables.

``html_extraction``  main content extraction from web pages
``quality``          model-based quality scoring
``simhash``          near-duplicate text clustering
``embedding_dedup``  near-duplicate embedding clustering
``decontamination``  benchmark contamination detection
``personal_data``    PII detection: email and IP addresses, card and phone numbers
``secret_scan``      detection of credentials and other high-entropy strings
``token_counts``     token counting, cached between runs
``packing``          packing into fixed-length training sequences
``chat_format``      conversation formatting with a loss mask

The subpackage is optional: it uses the library's general helpers, and nothing else imports it.
"""
