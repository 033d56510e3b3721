-- Exposures and clicks logged for another device, type, source or channel than the one targeted.
SELECT DISTINCT e.release_session, e.release_status, e.ct, e.bdp_day,
       e.device_num AS delivered_device, c.device_num AS targeted_device,
       e.device_type AS delivered_type, c.device_type AS targeted_type,
       e.sources AS delivered_source, c.sources AS targeted_source,
       e.channels AS delivered_channel, c.channels AS targeted_channel
FROM release_session_log e JOIN release_session_log c USING (release_session)
WHERE e.release_status IN ('03', '04') AND c.release_status = '01' AND NOT regexp_full_match(e.release_session, '0*')
  AND (e.device_num <> c.device_num OR e.device_type <> c.device_type OR e.sources <> c.sources OR e.channels <> c.channels)
