"""Query plans over the crash tables: the analyses, their variants, data
quality checks, approximate summaries, deliveries and the combined report."""
