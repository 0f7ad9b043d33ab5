"""DataFrame operators: series context, band detection, downsampling, scores, ESD, reports."""
