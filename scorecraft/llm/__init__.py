"""Text-corpus preparation: deduplication, language, quality, licence and URL
screening, benchmark decontamination, tokenization, sharding and web-archive
records.  Import the module of the operator you need."""
