"""End-to-end jobs that read sources, apply operators and write stored tables or report files."""
