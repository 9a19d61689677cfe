SELECT user_id, version_no, valid_from, valid_to, country, marketing_channel, fav_sport
FROM ${profile_versions}
