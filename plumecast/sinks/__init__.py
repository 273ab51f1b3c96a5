"""Writers for the file formats consumed by trainers, viewers and spreadsheets."""
