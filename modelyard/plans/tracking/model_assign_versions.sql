SELECT publication_id, model_name, bump, major, minor, model_version FROM {{publication_versions}}
