-- Directory and base name of every listed file, split at the last '/'.
SELECT file_id,
       CASE WHEN strpos(path, '/') > 0 THEN substr(path, 1, length(path) - strpos(reverse(path), '/')) ELSE '' END AS source_dir,
       CASE WHEN strpos(path, '/') > 0 THEN substr(path, length(path) - strpos(reverse(path), '/') + 2) ELSE path END AS source_file
FROM export_files
